-- uses: priced_orders
SELECT id AS customer_id,
       count(cents) AS order_count,
       coalesce(sum(cents), 0)::BIGINT AS sales_cents,
       min(created_at) AS first_order_at,
       max(created_at) AS last_order_at,
       coalesce(sum(cents) FILTER (is_early), 0)::BIGINT AS first_90d_cents,
       nullif(max(gap_days), 0)::INT AS longest_gap_days
FROM (SELECT DISTINCT id FROM customer_accounts WHERE id IS NOT NULL)
LEFT JOIN (
    SELECT customer_id AS id, created_at, cents,
           created_at < min(created_at) OVER in_order + INTERVAL 90 DAYS AS is_early,
           created_at::DATE - lag(created_at::DATE) OVER in_order AS gap_days
    FROM priced_orders
    WHERE created_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY created_at)
) USING (id)
GROUP BY id
