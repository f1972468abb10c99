-- uses: text_order_events
SELECT * EXCLUDE (msg_ts, is_object, payload_bytes) FROM text_order_events
