SELECT * REPLACE (CASE WHEN isfinite(price) THEN price END AS price),
       CASE WHEN isfinite(price * quantity::FLOAT) THEN price * quantity::FLOAT END AS total,
       dayname(invoice_date) AS day_of_week
FROM shopping_history
