-- uses: file_orders
SELECT CASE
           WHEN coalesce(sent.customer_id, '') = '' THEN 'missing_id'
           WHEN customer_number IS NULL THEN 'unreadable_id'
           WHEN accounts IS NULL THEN 'no_account'
           WHEN accounts = 1 THEN 'one_account'
           ELSE 'several_accounts'
       END AS outcome,
       count(*) AS order_count,
       coalesce(sum(total), 0) AS order_total,
       coalesce(sum(total * accounts), 0) AS joined_total
FROM file_orders
LEFT JOIN (SELECT id, count(*) AS accounts FROM customer_accounts GROUP BY id) ON id = customer_id
GROUP BY outcome
