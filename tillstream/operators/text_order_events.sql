-- Each order message as nine text fields.
-- uses: decoded_messages
SELECT * EXCLUDE (feed, kinds, texts),
       texts['order_id'] AS order_id,
       texts['created_at'] AS created_at,
       texts['discount'] AS discount,
       texts['product_id'] AS product_id,
       texts['quantity'] AS quantity,
       texts['subtotal'] AS subtotal,
       texts['tax'] AS tax,
       texts['total'] AS total,
       texts['customer_id'] AS customer_id
FROM decoded_messages
WHERE feed = 'orders'
