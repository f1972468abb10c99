-- uses: sales
SELECT shopping_mall, dayname(invoice_date) AS day_of_week,
       count(*) AS sale_count,
       sum(quantity)::BIGINT AS units,
       sum(total) AS revenue,
       count(DISTINCT invoice_date) AS trading_days,
       revenue / trading_days AS revenue_per_day
FROM sales
WHERE invoice_date IS NOT NULL
GROUP BY shopping_mall, day_of_week
