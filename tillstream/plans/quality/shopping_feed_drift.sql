-- uses: shopping_events
WITH lines AS (
    SELECT false AS is_live, * FROM shopping_history
    UNION ALL BY NAME
    SELECT true AS is_live, * FROM shopping_events WHERE is_object
), traits AS (
    SELECT is_live, gender, category, payment_method, shopping_mall,
           CASE WHEN age BETWEEN 0 AND 120 THEN age // 10 END::VARCHAR AS age_band,
           CASE WHEN NOT isfinite(price) THEN NULL
                WHEN price < 1 THEN -1
                ELSE floor(log2(price::DOUBLE)) END::VARCHAR AS price_band
    FROM lines
), shares AS (
    SELECT trait, count(*) FILTER (NOT is_live) AS old_rows, count(*) FILTER (is_live) AS new_rows,
           (old_rows + 0.5) / sum(old_rows + 0.5) OVER (PARTITION BY trait) AS old_share,
           (new_rows + 0.5) / sum(new_rows + 0.5) OVER (PARTITION BY trait) AS new_share
    FROM traits UNPIVOT INCLUDE NULLS (label FOR trait IN (COLUMNS(* EXCLUDE (is_live))))
    GROUP BY trait, label
)
SELECT trait, sum(old_rows)::BIGINT AS history_rows, sum(new_rows)::BIGINT AS live_rows,
       count(*) FILTER (old_rows = 0) AS new_values,
       count(*) FILTER (new_rows = 0) AS vanished_values,
       CASE WHEN history_rows > 0 AND live_rows > 0
            THEN sum((new_share - old_share) * ln(new_share / old_share)) END AS stability_index,
       stability_index >= 0.1 AS has_drifted
FROM shares
GROUP BY trait
