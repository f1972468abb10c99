-- The rows of the orders file and the order messages with types. `sent` holds the original text.
-- uses: text_order_events
SELECT origin, partition_id, msg_offset, msg_ts, is_object, payload_bytes, sent,
       wholes[1] AS order_id,
       CASE WHEN regexp_full_match(
                sent.created_at, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?Z?')
            THEN try_cast(sent.created_at AS TIMESTAMP) END AS created_at,
       numbers[5] AS discount,
       wholes[2] AS product_id,
       try_cast(wholes[3] AS INT) AS quantity,
       numbers[6] AS subtotal,
       numbers[7] AS tax,
       numbers[8] AS total,
       wholes[4] AS customer_id,
       numbers[4] AS customer_number
FROM (
    SELECT origin, partition_id, msg_offset, msg_ts, is_object, payload_bytes, sent,
           [CASE WHEN regexp_full_match(text, ' *[+-]?\d+(\.\d+)?([eE][+-]?\d+)? *')
                  AND isfinite(try_cast(text AS DOUBLE)) THEN trim(text) END
            FOR text IN [order_id, product_id, quantity, customer_id,
                         discount, subtotal, tax, total]] AS decimals,
           [try_cast(text AS DOUBLE) FOR text IN decimals] AS numbers,
           [CASE WHEN try_cast(text AS DECIMAL(38, 18)) % 1 = 0
                 THEN try_cast(try_cast(text AS DECIMAL(38, 18)) AS BIGINT) END
            FOR text IN decimals[:4]] AS wholes
    FROM (
        SELECT 'file' AS origin, * FROM order_csv_rows
        UNION ALL BY NAME
        SELECT 'topic' AS origin, * FROM text_order_events
    ) AS sent
)
