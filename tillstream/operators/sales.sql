-- Invoice lines with a finite line total.
SELECT *,
       (price * quantity::FLOAT)::DOUBLE AS total,
       date_trunc('month', invoice_date)::DATE AS month_start
FROM shopping_history
WHERE isfinite(price * quantity::FLOAT)
