-- uses: priced_orders
SELECT state,
       row_number() OVER (PARTITION BY state ORDER BY sum(cents) DESC, product_id)::INT AS place,
       product_id, count(*) AS order_count, sum(cents)::BIGINT AS sales_cents
FROM priced_orders
JOIN customer_accounts ON id = customer_id
WHERE product_id IS NOT NULL
GROUP BY state, product_id
QUALIFY place <= 5
