-- uses: shopping_events, order_events
SELECT hour_start,
       coalesce(mall_sales, 0) AS mall_sales,
       coalesce(mall_revenue, 0) AS mall_revenue,
       coalesce(online_orders, 0) AS online_orders,
       coalesce(online_revenue, 0) AS online_revenue
FROM (
    SELECT date_trunc('hour', msg_ts) AS hour_start,
           count(*) AS mall_sales, sum(total::DOUBLE) AS mall_revenue
    FROM shopping_events
    WHERE isfinite(price) AND quantity IS NOT NULL
    GROUP BY ALL
)
FULL JOIN (
    SELECT date_trunc('hour', msg_ts) AS hour_start,
           count(*) AS online_orders, sum(total) AS online_revenue
    FROM order_events
    WHERE total IS NOT NULL
    GROUP BY ALL
) USING (hour_start)
