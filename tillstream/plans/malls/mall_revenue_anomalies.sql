-- uses: sales
WITH days AS (
    SELECT shopping_mall, invoice_date, sum(total) AS revenue
    FROM sales
    WHERE shopping_mall IS NOT NULL AND invoice_date IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT shopping_mall,
           unnest(generate_series(
               min(invoice_date), (SELECT max(invoice_date) FROM days), INTERVAL 1 DAY))::DATE
               AS invoice_date
    FROM days
    GROUP BY shopping_mall
),
baselines AS (
    SELECT calendar.shopping_mall, calendar.invoice_date,
           avg(revenue) AS baseline_mean, stddev_samp(revenue) AS baseline_std
    FROM calendar
    JOIN days
        ON days.shopping_mall = calendar.shopping_mall
        AND dayofweek(days.invoice_date) = dayofweek(calendar.invoice_date)
        AND calendar.invoice_date - days.invoice_date BETWEEN 7 AND 56
    GROUP BY ALL
    HAVING count(*) >= 4 AND count(DISTINCT revenue) > 1
)
SELECT shopping_mall, invoice_date, coalesce(days.revenue, 0) AS revenue,
       baseline_mean, baseline_std,
       (coalesce(days.revenue, 0) - baseline_mean) / baseline_std AS z_score
FROM baselines
LEFT JOIN days USING (shopping_mall, invoice_date)
WHERE abs(z_score) > 3
