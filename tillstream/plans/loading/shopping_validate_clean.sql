SELECT *, count(*) AS copies,
       CASE
           WHEN invoice_no IS NULL OR quantity IS NULL OR price IS NULL OR invoice_date IS NULL
               THEN 'missing_required'
           WHEN price <= 0 THEN 'bad_price'
           WHEN quantity = 0 THEN 'bad_quantity'
           WHEN age < 0 OR age > 120 THEN 'bad_age'
           ELSE 'ok'
       END AS status
FROM (SELECT * REPLACE (CASE WHEN isfinite(price) THEN price END AS price) FROM shopping_history)
GROUP BY ALL
