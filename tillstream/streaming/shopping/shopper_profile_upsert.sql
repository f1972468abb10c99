SELECT customer_id,
       first(gender ORDER BY invoice_date DESC, gender DESC) FILTER (gender IS NOT NULL) AS gender,
       first(age ORDER BY invoice_date DESC, age DESC) FILTER (age IS NOT NULL) AS age,
       min(invoice_date) AS first_date,
       max(invoice_date) AS last_date,
       count(*) AS line_count,
       coalesce(sum(total::DOUBLE) FILTER (isfinite(total)), 0) AS revenue
FROM (SELECT *, price * quantity::FLOAT AS total FROM shopping_history)
WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
GROUP BY customer_id
