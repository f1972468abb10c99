-- uses: order_events
SELECT partition_id, msg_offset,
       CASE
           WHEN payload_bytes = 0 THEN 'empty'
           WHEN NOT is_object THEN 'malformed'
           WHEN order_id IS NULL THEN 'bad_order_id'
           WHEN created_at IS NULL THEN 'bad_created_at'
           WHEN total IS NULL THEN 'bad_total'
           WHEN customer_id IS NULL THEN 'bad_customer_id'
           WHEN id IS NULL THEN 'unknown_customer'
       END AS reason
FROM order_events
LEFT JOIN (SELECT DISTINCT id FROM customer_accounts) ON id = customer_id
WHERE reason IS NOT NULL
