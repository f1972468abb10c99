-- uses: sales
SELECT *,
       sum(revenue) OVER (
           PARTITION BY shopping_mall ORDER BY invoice_date
           RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) / 7 AS average_7d,
       sum(revenue) OVER (
           PARTITION BY shopping_mall, year(invoice_date) ORDER BY invoice_date) AS year_to_date
FROM (
    SELECT shopping_mall, invoice_date, sum(total) AS revenue
    FROM sales
    WHERE invoice_date IS NOT NULL
    GROUP BY ALL
)
