-- uses: file_orders
SELECT source, state, sum(total) AS total_sum_amount
FROM file_orders
JOIN customer_accounts ON id = customer_id
GROUP BY ALL
