SELECT *,
       row_count / sum(row_count) OVER whole AS share,
       sum(row_count) OVER (whole ORDER BY band_start) / sum(row_count) OVER whole
           AS cumulative_share
FROM (
    SELECT category,
           CASE WHEN price < 1 THEN 0 ELSE pow(2, floor(log2(price::DOUBLE))) END AS band_start,
           count(*) AS row_count
    FROM shopping_history
    WHERE isfinite(price)
    GROUP BY ALL
)
WINDOW whole AS (PARTITION BY category)
