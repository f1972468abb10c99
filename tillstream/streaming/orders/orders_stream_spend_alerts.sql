-- uses: order_events
SELECT *
FROM (
    SELECT customer_id, msg_ts::DATE AS sent_date, msg_ts, partition_id, msg_offset,
           (sum((total::VARCHAR::DECIMAL(30, 2) * 100)::BIGINT) OVER in_order)::BIGINT
               AS spent_cents,
           row_number() OVER in_order AS order_count
    FROM order_events
    WHERE customer_id IS NOT NULL AND abs(total) < 1e12
    WINDOW in_order AS (
        PARTITION BY customer_id, msg_ts::DATE ORDER BY msg_ts, partition_id, msg_offset)
)
WHERE spent_cents >= 50000
QUALIFY order_count = min(order_count) OVER (PARTITION BY customer_id, sent_date)
