WITH RECURSIVE steps AS (
    SELECT *,
           lag(product_id) OVER in_order AS previous,
           created_at - lag(created_at) OVER in_order AS gap
    FROM (SELECT DISTINCT customer_id, created_at, product_id FROM order_history)
    WHERE customer_id IS NOT NULL AND created_at IS NOT NULL AND product_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY created_at, product_id)
),
links AS (
    SELECT product, neighbour
    FROM (
        SELECT customer_id,
               unnest([product_id, previous]) AS product,
               unnest([previous, product_id]) AS neighbour
        FROM steps
        WHERE product_id <> previous AND gap <= INTERVAL 30 MINUTES
    )
    GROUP BY product, neighbour
    QUALIFY row_number() OVER (
        PARTITION BY product ORDER BY count(DISTINCT customer_id) DESC, neighbour) = 1
),
edges AS (SELECT product, neighbour FROM links UNION ALL SELECT neighbour, product FROM links),
relatives AS (
    SELECT product_id, product_id AS relative FROM steps
    UNION
    SELECT product_id, neighbour FROM relatives JOIN edges ON product = relative
)
SELECT product_id, min(relative) AS family_id, count(*) AS family_size
FROM relatives
GROUP BY product_id
