-- uses: basket_items
WITH items AS (
    SELECT *,
           count(*) OVER (PARTITION BY category) AS with_category,
           count(DISTINCT invoice_no) OVER () AS all_baskets
    FROM basket_items
)
SELECT a.category AS category_a, b.category AS category_b,
       count(*) AS basket_count,
       basket_count / max(a.all_baskets) AS support,
       basket_count / max(a.with_category) AS confidence,
       confidence / (max(b.with_category) / max(a.all_baskets)) AS lift
FROM items AS a
JOIN items AS b ON a.invoice_no = b.invoice_no AND a.category <> b.category
GROUP BY category_a, category_b
