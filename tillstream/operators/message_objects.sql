-- The messages of both topics. `body` is null unless the payload is one JSON object.
SELECT * EXCLUDE (payload),
       CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS body
FROM (
    SELECT 'shopping' AS feed, *, try(decode(msg_value)) AS payload FROM shopping_messages
    UNION ALL
    SELECT 'orders', *, try(decode(msg_value)) FROM order_messages
)
