SELECT from_mall, to_mall,
       count(*) AS move_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_mall) AS share,
       avg(gap_days) AS average_gap_days
FROM (
    SELECT shopping_mall AS from_mall,
           lead(shopping_mall) OVER visits AS to_mall,
           lead(invoice_date) OVER visits - invoice_date AS gap_days
    FROM (SELECT DISTINCT customer_id, invoice_date, shopping_mall FROM shopping_history)
    WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL AND shopping_mall IS NOT NULL
    WINDOW visits AS (PARTITION BY customer_id ORDER BY invoice_date, shopping_mall)
)
WHERE to_mall IS NOT NULL
GROUP BY from_mall, to_mall
