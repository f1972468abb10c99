-- uses: shopping_events
SELECT partition_id,
       count(*) AS row_count,
       count(DISTINCT msg_offset) AS distinct_offsets,
       min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset,
       count(total) FILTER (isfinite(price)) AS sale_count,
       coalesce(sum(total::DOUBLE) FILTER (isfinite(price)), 0) AS revenue
FROM shopping_events
GROUP BY partition_id
