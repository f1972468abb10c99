-- uses: newest_orders
SELECT order_id, partition_id, msg_offset, msg_ts, customer_id, total, message_count
FROM newest_orders
