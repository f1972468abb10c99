-- The last value of each top-level key of each message, with its kind and as text.
-- uses: message_objects
SELECT feed, partition_id, msg_offset, entry.key AS field_name, entry.id AS place,
       CASE
           WHEN entry.type = 'VARCHAR' THEN 'string'
           WHEN entry.type IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(entry.type)
           WHEN entry.value::VARCHAR = 'NaN' THEN 'nan'
           WHEN regexp_full_match(entry.value::VARCHAR, '-?\d+') THEN 'integer'
           ELSE 'decimal'
       END AS kind,
       CASE WHEN kind = 'decimal' THEN entry.value::VARCHAR::DOUBLE END AS number,
       CASE
           WHEN kind = 'nan' OR isinf(number) THEN '"' || entry.value::VARCHAR || '"'
           WHEN abs(number) >= 1e7 OR (abs(number) < 1e-3 AND number <> 0)
               THEN regexp_replace(printf('%.14e', number), '(\.\d+?)0*e\+?(-?)0*', '\1E\2')
           ELSE entry.value ->> '$'
       END AS text
FROM message_objects, json_each(body) AS entry
QUALIFY entry.id = max(entry.id) OVER (PARTITION BY feed, partition_id, msg_offset, entry.key)
