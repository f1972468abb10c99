-- uses: logged_runs
SELECT source, state,
       count(*) AS run_count,
       arg_max(total_sum_amount, run) AS latest_total,
       sum(total_sum_amount) AS all_time_total
FROM (
    SELECT *
    FROM logged_runs
    WHERE isfinite(total_sum_amount)
    QUALIFY row_number() OVER (
        PARTITION BY source, state, run
        ORDER BY processed_at DESC, batch_id DESC, total_sum_amount DESC) = 1
)
GROUP BY ALL
