WITH versions AS (
    SELECT id, full_name, address, source, state,
           min(export) AS valid_from, CASE WHEN max(export) = 1 THEN 2 END AS valid_to
    FROM (
        SELECT *, 1 AS export FROM customer_accounts_earlier
        UNION ALL
        SELECT *, 2 FROM customer_accounts
    )
    WHERE id IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       CASE
           WHEN min(valid_from) OVER account = 2 THEN 'opened'
           WHEN bool_and(valid_to IS NOT NULL) OVER account THEN 'closed'
           WHEN bool_and(valid_from = 1 AND valid_to IS NULL) OVER account THEN 'kept'
           ELSE 'changed'
       END AS account_status
FROM versions
WINDOW account AS (PARTITION BY id)
