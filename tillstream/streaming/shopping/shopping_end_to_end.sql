-- uses: accepted_lines
SELECT invoice_date, dayname(invoice_date) AS day_of_week,
       count(*) AS row_count,
       sum(total::DOUBLE) FILTER (isfinite(total)) AS revenue
FROM (SELECT invoice_date, price * quantity::FLOAT AS total FROM accepted_lines)
GROUP BY ALL
