-- uses: shopping_events
SELECT invoice_date, dayname(invoice_date) AS day_of_week,
       count(*) AS row_count,
       sum(total::DOUBLE) FILTER (isfinite(total)) AS revenue
FROM shopping_events
GROUP BY invoice_date
