-- uses: order_events
WITH marked AS (
    SELECT customer_id, created_at, total,
           created_at - lag(created_at) OVER (PARTITION BY customer_id ORDER BY created_at)
               > INTERVAL 30 MINUTES AS opens
    FROM order_events
    WHERE customer_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT customer_id,
       min(created_at) AS first_order_at,
       max(created_at) AS last_order_at,
       count(*) AS order_count,
       sum(total) AS sales_amount
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY created_at) AS session
    FROM marked
)
GROUP BY customer_id, session
