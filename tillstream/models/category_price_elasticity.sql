SELECT category,
       count(*) AS row_count,
       regr_slope(ln(quantity), ln(price::DOUBLE)) AS elasticity,
       regr_intercept(ln(quantity), ln(price::DOUBLE)) AS intercept,
       regr_r2(ln(quantity), ln(price::DOUBLE)) AS r_squared
FROM shopping_history
WHERE isfinite(price) AND price > 0 AND quantity > 0
GROUP BY category
HAVING count(*) >= 30 AND count(DISTINCT price) > 1 AND count(DISTINCT quantity) > 1
