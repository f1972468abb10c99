-- Each message with the kind and the text of its values, by key.
-- uses: message_objects, message_fields
SELECT feed, partition_id, msg_offset, msg_ts, body IS NOT NULL AS is_object, kinds, texts,
       coalesce(octet_length(msg_value), 0)::INT AS payload_bytes
FROM message_objects
LEFT JOIN (
    SELECT feed, partition_id, msg_offset,
           map_from_entries(list((field_name, kind))) AS kinds,
           map_from_entries(list((field_name, text))) AS texts
    FROM message_fields
    GROUP BY ALL
) USING (feed, partition_id, msg_offset)
