SELECT column_name,
       count(value) AS value_count,
       avg(value) AS mean,
       CASE WHEN column_name <> 'invoice_date' THEN stddev_samp(value) END AS std,
       min(value) AS min_value,
       quantile_cont(value, 0.25) AS q25,
       quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75,
       max(value) AS max_value
FROM (SELECT unnest(['age', 'quantity', 'price', 'invoice_date']) AS column_name)
LEFT JOIN (
    SELECT *
    FROM (
        SELECT unnest(['age', 'quantity', 'price', 'invoice_date']) AS column_name,
               unnest([age, quantity, price::DOUBLE, invoice_date - DATE '1970-01-01']) AS value
        FROM shopping_history
    )
    WHERE isfinite(value)
) USING (column_name)
GROUP BY column_name
