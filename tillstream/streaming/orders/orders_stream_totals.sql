-- uses: order_events
SELECT source, state, sum(total) AS total_sum_amount
FROM order_events
JOIN customer_accounts ON id = customer_id
GROUP BY ALL
