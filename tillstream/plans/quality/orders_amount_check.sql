SELECT order_id, created_at,
       cents[1] - coalesce(cents[2], 0) + cents[3] AS expected_cents,
       cents[4] AS total_cents,
       total_cents - expected_cents AS difference_cents
FROM (
    SELECT order_id, created_at,
           [CASE WHEN abs(amount) < 1e15 THEN (amount::VARCHAR::DECIMAL(30, 2) * 100)::BIGINT END
            FOR amount IN [subtotal, discount, tax, total]] AS cents
    FROM order_history
)
WHERE abs(difference_cents) > 1
