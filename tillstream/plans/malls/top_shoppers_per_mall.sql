-- uses: sales
SELECT shopping_mall,
       row_number() OVER (PARTITION BY shopping_mall ORDER BY revenue DESC, customer_id)::INT
           AS place,
       customer_id, sale_count, revenue
FROM (
    SELECT shopping_mall, customer_id, count(*) AS sale_count, round(sum(total), 2) AS revenue
    FROM sales
    WHERE shopping_mall IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 10
