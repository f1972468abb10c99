-- uses: priced_orders
SELECT source, date_trunc('month', created_at)::DATE AS month_start,
       count(*) AS order_count,
       count(DISTINCT customer_id) AS buyer_count,
       sum(cents)::BIGINT AS sales_cents,
       avg(cents) AS average_order_cents,
       count(*) FILTER (cents < 0) AS refund_count,
       count(*) FILTER (isfinite(discount) AND discount > 0) / count(*) AS discounted_share
FROM priced_orders
JOIN customer_accounts ON id = customer_id
WHERE created_at IS NOT NULL
GROUP BY ALL
