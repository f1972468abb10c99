SELECT invoice_no, invoice_date, shopping_mall, category, price,
       q25 - 3 * (q75 - q25) AS lower_fence,
       q75 + 3 * (q75 - q25) AS upper_fence
FROM (
    SELECT *,
           quantile_cont(price::DOUBLE, 0.25) OVER (PARTITION BY category) AS q25,
           quantile_cont(price::DOUBLE, 0.75) OVER (PARTITION BY category) AS q75
    FROM shopping_history
    WHERE isfinite(price)
)
WHERE price < lower_fence OR price > upper_fence
