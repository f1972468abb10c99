-- uses: priced_orders
SELECT product_id, place, sales_cents::BIGINT AS sales_cents, so_far / whole AS cumulative_share,
       CASE
           WHEN (so_far - sales_cents) * 100 < whole * 80 THEN 'A'
           WHEN (so_far - sales_cents) * 100 < whole * 95 THEN 'B'
           ELSE 'C'
       END AS abc_class
FROM (
    SELECT *,
           row_number() OVER best_first AS place,
           sum(sales_cents) OVER best_first AS so_far,
           sum(sales_cents) OVER () AS whole
    FROM (SELECT product_id, sum(cents) AS sales_cents FROM priced_orders GROUP BY product_id)
    WHERE product_id IS NOT NULL AND sales_cents > 0
    WINDOW best_first AS (ORDER BY sales_cents DESC, product_id)
)
