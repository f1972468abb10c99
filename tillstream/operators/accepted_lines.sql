-- The export lines with ten well-formed fields, under the declared schema.
SELECT file_name, line_no,
       fields[1] AS invoice_no,
       fields[2] AS customer_id,
       fields[3] AS gender,
       CASE WHEN regexp_full_match(fields[4], '-?\d+') THEN try_cast(fields[4] AS INT) END AS age,
       fields[5] AS category,
       CASE WHEN regexp_full_match(fields[6], '-?\d+')
            THEN try_cast(fields[6] AS INT) END AS quantity,
       CASE WHEN regexp_full_match(fields[7], '-?\d+(\.\d+)?')
            THEN try_cast(fields[7] AS FLOAT) END AS price,
       fields[8] AS payment_method,
       CASE WHEN regexp_full_match(fields[9], '\d\d?/\d\d?/\d{4}')
            THEN try_strptime(fields[9], '%d/%m/%Y')::DATE END AS invoice_date,
       fields[10] AS shopping_mall,
       fields[9] AS date_text
FROM (
    SELECT file_name, line_no,
           [nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1)
           ] AS fields
    FROM shopping_csv_lines
    WHERE line_no <> 1 AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){10}')
)
