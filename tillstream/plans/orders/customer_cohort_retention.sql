WITH dated AS (
    SELECT customer_id, created_at,
           date_trunc('month', min(created_at) OVER (PARTITION BY customer_id))::DATE
               AS cohort_month
    FROM order_history
    WHERE customer_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, created_at)::INT AS month_offset, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention
FROM dated
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL)
    USING (cohort_month)
GROUP BY cohort_month, month_offset, cohort_size
