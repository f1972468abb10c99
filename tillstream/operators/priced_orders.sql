-- Past orders with a usable total, in whole cents.
SELECT *, (total::VARCHAR::DECIMAL(30, 2) * 100)::BIGINT AS cents
FROM order_history
WHERE isfinite(total) AND abs(total) < 1e12
