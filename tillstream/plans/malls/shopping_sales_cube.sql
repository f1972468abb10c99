-- uses: sales
SELECT grouping(shopping_mall, category, payment_method, month_start)::INT AS rollup_mask,
       shopping_mall, category, payment_method, month_start,
       count(*) AS sale_count, sum(quantity)::BIGINT AS units, sum(total) AS revenue
FROM sales
GROUP BY CUBE (shopping_mall, category, payment_method, month_start)
HAVING count(*) > 0
