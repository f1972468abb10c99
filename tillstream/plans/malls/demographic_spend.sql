-- uses: sales
SELECT *,
       revenue / sale_count AS average_total,
       (sale_count / sum(sale_count) OVER (PARTITION BY gender, age_band))
           / (sum(sale_count) OVER (PARTITION BY category) / sum(sale_count) OVER ()) AS preference
FROM (
    SELECT gender, CASE WHEN age BETWEEN 0 AND 120 THEN age // 10 * 10 END AS age_band, category,
           count(*) AS sale_count, sum(total) AS revenue
    FROM sales
    GROUP BY ALL
)
