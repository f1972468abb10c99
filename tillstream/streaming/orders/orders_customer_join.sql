-- uses: file_orders
SELECT sent.order_id, sent.created_at, sent.discount, sent.product_id, sent.quantity,
       sent.subtotal, sent.tax, sent.total, sent.customer_id, customer_accounts.*
FROM file_orders
JOIN customer_accounts ON id = file_orders.customer_id
