-- uses: order_events
SELECT source, window_start, count(*) AS order_count, sum(total) AS sales_amount
FROM (
    SELECT source, total,
           time_bucket(INTERVAL 6 HOURS, created_at) - to_hours(unnest([0, 6, 12, 18]))
               AS window_start
    FROM order_events
    JOIN customer_accounts ON id = customer_id
    WHERE msg_ts <= created_at + INTERVAL 24 HOURS
)
GROUP BY ALL
