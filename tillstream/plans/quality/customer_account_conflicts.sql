-- uses: file_orders
SELECT id AS customer_id, account_rows, label_variants,
       count(file_orders.customer_id) AS order_count,
       coalesce(sum(total), 0) * (account_rows - 1) AS overcounted_amount
FROM (
    SELECT id, count(*) AS account_rows, count(DISTINCT (source, state)) AS label_variants
    FROM customer_accounts
    WHERE id IS NOT NULL
    GROUP BY id
    HAVING account_rows > 1
)
LEFT JOIN file_orders ON file_orders.customer_id = id
GROUP BY id, account_rows, label_variants
