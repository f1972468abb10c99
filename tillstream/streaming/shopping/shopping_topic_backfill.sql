-- uses: shopping_events
SELECT partition_id,
       CASE WHEN msg_offset >= start_offset THEN 'live' ELSE 'backfill' END AS load_path,
       count(*) AS row_count,
       min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset,
       coalesce(sum(total::DOUBLE) FILTER (isfinite(price)), 0) AS revenue
FROM (
    SELECT *,
           min(msg_offset) FILTER (msg_ts >= TIMESTAMP '2025-01-18 15:00:00')
               OVER (PARTITION BY partition_id) AS start_offset
    FROM shopping_events
)
GROUP BY ALL
