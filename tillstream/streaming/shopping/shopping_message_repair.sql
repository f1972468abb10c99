-- uses: shopping_message_quarantine, message_fields
WITH best_values AS (
    SELECT DISTINCT partition_id, msg_offset, reason, lower(field_name) AS name, text,
           CASE WHEN regexp_full_match(text, ' *[+-]?\d+(\.\d+)?([eE][+-]?\d+)? *')
                THEN try_cast(text AS DOUBLE) END AS amount
    FROM shopping_message_quarantine JOIN message_fields USING (partition_id, msg_offset)
    WHERE feed = 'shopping' AND text IS NOT NULL
    QUALIFY rank() OVER (
        PARTITION BY partition_id, msg_offset, name ORDER BY field_name <> name
    ) = 1
), chosen AS (
    SELECT partition_id, msg_offset, reason, name,
           min(text) AS text, min(amount) AS amount, count(*) > 1 AS is_disputed
    FROM best_values
    WHERE name IN (SELECT column_name FROM (DESCRIBE shopping_history))
    GROUP BY ALL
), sent AS (
    SELECT partition_id, msg_offset, reason,
           map_from_entries(list((name, text))) AS texts,
           map_from_entries(list((name, amount))) AS amounts,
           map_from_entries(list((name, if(amount % 1 = 0, try_cast(amount AS INT), NULL)))) AS ints
    FROM chosen
    GROUP BY ALL
    HAVING NOT bool_or(is_disputed)
)
SELECT partition_id, msg_offset, reason,
       texts['invoice_no'] AS invoice_no,
       texts['customer_id'] AS customer_id,
       texts['gender'] AS gender,
       ints['age'] AS age,
       texts['category'] AS category,
       ints['quantity'] AS quantity,
       try_cast(amounts['price'] AS FLOAT) AS price,
       texts['payment_method'] AS payment_method,
       CASE WHEN regexp_full_match(texts['invoice_date'], '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}')
            THEN try_strptime(texts['invoice_date'], ['%Y-%m-%d', '%d/%m/%Y'])::DATE
       END AS invoice_date,
       texts['shopping_mall'] AS shopping_mall
FROM sent
WHERE invoice_no IS NOT NULL AND quantity IS NOT NULL AND isfinite(price)
  AND invoice_date IS NOT NULL
  AND (age IS NOT NULL OR coalesce(texts['age'], 'NaN') IN ('NaN', '"NaN"'))
