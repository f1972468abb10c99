-- uses: sales
WITH months AS (
    SELECT category, month_start, count(*) AS sale_count, sum(total) AS revenue
    FROM sales
    WHERE invoice_date IS NOT NULL
    GROUP BY ALL
)
SELECT this.*,
       this.revenue / month_before.revenue AS month_ratio,
       this.revenue / year_before.revenue AS year_ratio
FROM months AS this
LEFT JOIN months AS month_before
    ON month_before.category IS NOT DISTINCT FROM this.category
    AND month_before.month_start = this.month_start - INTERVAL 1 MONTH
    AND month_before.revenue > 0
LEFT JOIN months AS year_before
    ON year_before.category IS NOT DISTINCT FROM this.category
    AND year_before.month_start = this.month_start - INTERVAL 1 YEAR
    AND year_before.revenue > 0
