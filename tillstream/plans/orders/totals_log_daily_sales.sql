-- uses: logged_runs
WITH closing AS (
    SELECT *, try_cast(regexp_extract(processed_at, '^\d{4}-\d\d-\d\d') AS DATE) AS log_date
    FROM logged_runs
    WHERE isfinite(total_sum_amount) AND log_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY source, state, run, log_date
        ORDER BY processed_at DESC, batch_id DESC, total_sum_amount DESC) = 1
)
SELECT source, state, log_date, round(sum(total_sum_amount - earlier), 2) AS sales_amount
FROM (
    SELECT *,
           lag(total_sum_amount, 1, 0) OVER (PARTITION BY source, state, run ORDER BY log_date)
               AS earlier
    FROM closing
)
GROUP BY ALL
