-- uses: sales
SELECT shopping_mall, month_start,
       count(*) AS basket_count,
       avg(lines) AS average_lines,
       avg(value) AS average_value,
       quantile_cont(value, 0.5) AS median_value,
       quantile_cont(value, 0.9) AS p90_value
FROM (
    SELECT invoice_no, shopping_mall, invoice_date, month_start,
           count(*) AS lines, sum(total) AS value
    FROM sales
    WHERE invoice_no IS NOT NULL AND invoice_date IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
