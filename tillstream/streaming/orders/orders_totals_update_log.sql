-- uses: order_events
SELECT source, state,
       time_bucket(INTERVAL 15 SECONDS, msg_ts) + INTERVAL 15 SECONDS AS interval_end,
       count(*) AS new_orders,
       sum(sum(total)) OVER (PARTITION BY source, state ORDER BY interval_end) AS total_sum_amount
FROM order_events
JOIN customer_accounts ON id = customer_id
GROUP BY source, state, interval_end
