SELECT invoice_no, count(DISTINCT (customer_id, invoice_date)) AS purchase_count,
       count(*) AS line_count, min(invoice_date) AS first_date, max(invoice_date) AS last_date
FROM shopping_history
WHERE invoice_no IS NOT NULL AND customer_id IS NOT NULL AND invoice_date IS NOT NULL
GROUP BY invoice_no
HAVING purchase_count > 1
