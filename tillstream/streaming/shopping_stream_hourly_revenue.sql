-- uses: shopping_events
SELECT shopping_mall, date_trunc('hour', msg_ts) AS hour_start,
       count(*) AS sale_count, sum(quantity)::BIGINT AS units, sum(total::DOUBLE) AS revenue
FROM shopping_events
WHERE isfinite(price) AND quantity IS NOT NULL
GROUP BY ALL
