-- uses: sales, shopping_events
SELECT shopping_mall, invoice_date,
       count(*) AS sale_count, sum(quantity)::BIGINT AS units, sum(total) AS revenue,
       CASE
           WHEN bool_and(NOT is_live) THEN 'kept'
           WHEN bool_and(is_live) THEN 'inserted'
           ELSE 'updated'
       END AS merge_action
FROM (
    SELECT shopping_mall, invoice_date, quantity, total, false AS is_live FROM sales
    UNION ALL
    SELECT shopping_mall, invoice_date, quantity, total, true
    FROM shopping_events
    WHERE kinds['shopping_mall'] = 'string' AND isfinite(total)
)
WHERE shopping_mall IS NOT NULL AND invoice_date IS NOT NULL
GROUP BY shopping_mall, invoice_date
