SELECT (SELECT count(*) FROM shopping_history) AS row_count,
       count(*) AS distinct_rows,
       (SELECT count(*) FROM shopping_history) - count(*) AS duplicate_rows
FROM (
    SELECT DISTINCT * REPLACE (CASE WHEN NOT isnan(price) THEN price END AS price)
    FROM shopping_history
)
