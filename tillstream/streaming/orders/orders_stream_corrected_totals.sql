-- uses: newest_orders
SELECT source, state, count(*) AS order_count, sum(total) AS total_sum_amount
FROM newest_orders
JOIN customer_accounts ON id = customer_id
GROUP BY ALL
