WITH moves AS (
    SELECT DISTINCT order_id, customer_id, product_id, created_at, quantity FROM order_history
), traced AS (
    SELECT refund.*, purchase.order_id AS purchase_order_id, purchase.created_at AS purchased_at,
           purchase.quantity AS bought_units
    FROM moves AS refund
    LEFT JOIN moves AS purchase
           ON purchase.customer_id = refund.customer_id AND purchase.product_id = refund.product_id
          AND purchase.quantity > 0 AND purchase.created_at <= refund.created_at
    WHERE refund.quantity < 0
    QUALIFY row_number() OVER (
        PARTITION BY refund
        ORDER BY purchase.created_at DESC, purchase.quantity DESC, purchase.order_id DESC NULLS LAST
    ) = 1
)
SELECT * EXCLUDE (bought_units),
       -(sum(quantity) FILTER (bought_units IS NOT NULL) OVER (
           PARTITION BY customer_id, product_id, purchased_at
           ORDER BY created_at, quantity, order_id NULLS FIRST
       ))::BIGINT AS refunded_units,
       CASE
           WHEN customer_id IS NULL OR product_id IS NULL OR created_at IS NULL THEN 'untraceable'
           WHEN bought_units IS NULL THEN 'no_purchase'
           WHEN refunded_units > bought_units THEN 'exceeds_purchase'
           ELSE 'matched'
       END AS status
FROM traced
