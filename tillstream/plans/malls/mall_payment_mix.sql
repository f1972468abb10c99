-- uses: sales
SELECT shopping_mall, month_start,
       count(*) AS sale_count,
       sum(CASE WHEN payment_method = 'Cash' THEN total ELSE 0 END) AS cash_revenue,
       sum(CASE WHEN payment_method = 'Credit Card' THEN total ELSE 0 END) AS credit_revenue,
       sum(CASE WHEN payment_method = 'Debit Card' THEN total ELSE 0 END) AS debit_revenue,
       sum(CASE WHEN payment_method IN ('Cash', 'Credit Card', 'Debit Card') THEN 0 ELSE total END)
           AS other_revenue,
       count(*) FILTER (payment_method = 'Cash') / count(*) AS cash_share
FROM sales
WHERE invoice_date IS NOT NULL
GROUP BY ALL
