SELECT topic, partition_id, msg_offset, msg_ts,
       CASE WHEN msg_value IS NOT NULL THEN try(decode(msg_value)) IS NOT NULL END AS is_text,
       coalesce(try(decode(msg_value)), hex(msg_value)) AS message
FROM shopping_messages
