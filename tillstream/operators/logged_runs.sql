-- Every row of the totals log with the number of the run that wrote it.
SELECT *
FROM totals_log
JOIN (
    SELECT processed_at, batch_id,
           count(*) FILTER (restarted) OVER (ORDER BY processed_at, batch_id) AS run
    FROM (
        SELECT *, batch_id < lag(batch_id) OVER (ORDER BY processed_at, batch_id) AS restarted
        FROM (SELECT DISTINCT processed_at, batch_id FROM totals_log)
    )
) USING (processed_at, batch_id)
