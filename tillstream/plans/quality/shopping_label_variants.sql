SELECT *,
       first_value(spelling) OVER (variants ORDER BY row_count DESC, spelling) AS usual_spelling,
       count(*) OVER variants AS variant_count
FROM (
    SELECT column_name, spelling, count(*) AS row_count
    FROM shopping_history
    UNPIVOT (spelling FOR column_name IN (gender, category, payment_method, shopping_mall))
    GROUP BY ALL
)
WINDOW variants AS (
    PARTITION BY column_name, nfc_normalize(upper(replace(trim(spelling, ' '), 'ß', 'ss'))))
