-- uses: file_orders
SELECT order_id, created_at, discount, product_id, quantity, subtotal, tax, total, customer_id,
       concat_ws(
           ',',
           CASE WHEN order_id IS NULL AND sent.order_id IS NOT NULL THEN 'order_id' END,
           CASE WHEN created_at IS NULL AND sent.created_at IS NOT NULL THEN 'created_at' END,
           CASE WHEN discount IS NULL AND sent.discount IS NOT NULL THEN 'discount' END,
           CASE WHEN product_id IS NULL AND sent.product_id IS NOT NULL THEN 'product_id' END,
           CASE WHEN quantity IS NULL AND sent.quantity IS NOT NULL THEN 'quantity' END,
           CASE WHEN subtotal IS NULL AND sent.subtotal IS NOT NULL THEN 'subtotal' END,
           CASE WHEN tax IS NULL AND sent.tax IS NOT NULL THEN 'tax' END,
           CASE WHEN total IS NULL AND sent.total IS NOT NULL THEN 'total' END,
           CASE WHEN customer_id IS NULL AND sent.customer_id IS NOT NULL THEN 'customer_id' END
       ) AS bad_fields
FROM file_orders
