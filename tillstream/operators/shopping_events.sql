-- Each shopping message under the declared schema, with its line total.
-- uses: decoded_messages
SELECT * EXCLUDE (feed),
       texts['invoice_no'] AS invoice_no,
       texts['customer_id'] AS customer_id,
       texts['gender'] AS gender,
       CASE WHEN kinds['age'] = 'integer' THEN try_cast(texts['age'] AS INT) END AS age,
       texts['category'] AS category,
       CASE WHEN kinds['quantity'] = 'integer'
            THEN try_cast(texts['quantity'] AS INT) END AS quantity,
       CASE WHEN kinds['price'] IN ('integer', 'decimal', 'nan')
            THEN try_cast(trim(texts['price'], '"') AS FLOAT) END AS price,
       texts['payment_method'] AS payment_method,
       CASE WHEN regexp_full_match(texts['invoice_date'], '\d{4}-\d\d-\d\d')
            THEN try_cast(texts['invoice_date'] AS DATE) END AS invoice_date,
       texts['shopping_mall'] AS shopping_mall,
       price * quantity::FLOAT AS total
FROM decoded_messages
WHERE feed = 'shopping'
