WITH columns AS (
    SELECT unnest(['order_id', 'created_at', 'discount', 'product_id', 'quantity', 'subtotal',
                   'tax', 'total', 'customer_id']) AS column_name,
           unnest(range(9))::INT AS position
),
cells AS (
    SELECT column_name,
           CASE
               WHEN text IS NULL OR text = '' THEN 'null'
               WHEN regexp_full_match(text, ' *[+-]?\d+ *') AND try_cast(text AS BIGINT) IS NOT NULL
                   THEN CASE WHEN try_cast(text AS INT) IS NULL THEN 'bigint' ELSE 'int' END
               WHEN regexp_full_match(text, ' *[+-]?\d+(\.\d+)?([eE][+-]?\d+)? *')
                   AND isfinite(try_cast(text AS DOUBLE)) THEN 'decimal'
               WHEN regexp_full_match(
                        text, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?Z?')
                   AND try_cast(text AS TIMESTAMP) IS NOT NULL THEN 'time'
               ELSE 'other'
           END AS class
    FROM order_csv_rows
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, position,
       count(*) FILTER (class = 'null') AS null_count,
       count(*) FILTER (class IN ('int', 'bigint')) AS integer_count,
       count(*) FILTER (class = 'decimal') AS decimal_count,
       count(*) FILTER (class = 'time') AS time_count,
       count(*) FILTER (class = 'other') AS other_count,
       CASE
           WHEN bool_and(nullif(class, 'null') = 'int') THEN 'int'
           WHEN bool_and(nullif(class, 'null') IN ('int', 'bigint')) THEN 'bigint'
           WHEN bool_and(nullif(class, 'null') IN ('int', 'bigint', 'decimal')) THEN 'double'
           WHEN bool_and(nullif(class, 'null') = 'time') THEN 'timestamp'
           ELSE 'string'
       END AS inferred_type
FROM columns
LEFT JOIN cells USING (column_name)
GROUP BY column_name, position
