SELECT source, state, total_sum_amount, processed_at, batch_id,
       count(DISTINCT (processed_at, batch_id)) OVER pair AS version_count
FROM totals_log
WINDOW pair AS (PARTITION BY source, state)
QUALIFY row_number() OVER (
    pair ORDER BY processed_at DESC, batch_id DESC, total_sum_amount DESC NULLS LAST) = 1
