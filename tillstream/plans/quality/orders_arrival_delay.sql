-- uses: order_events
SELECT msg_ts::DATE AS sent_date,
       count(*) AS message_count,
       count(*) FILTER (delay > 3600) AS late_count,
       count(*) FILTER (delay < 0) AS early_count,
       quantile_cont(delay, 0.5) AS median_delay,
       quantile_cont(delay, 0.95) AS p95_delay,
       max(delay) AS max_delay
FROM (SELECT msg_ts, (epoch_us(msg_ts) - epoch_us(created_at)) / 1e6 AS delay FROM order_events)
WHERE delay IS NOT NULL
GROUP BY sent_date
