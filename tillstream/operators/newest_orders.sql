-- The newest message of each order, with the number of its messages.
-- uses: order_events
SELECT *, count(*) OVER (PARTITION BY order_id) AS message_count
FROM order_events
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY msg_ts DESC, partition_id DESC, msg_offset DESC) = 1
