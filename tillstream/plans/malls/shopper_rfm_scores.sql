-- uses: sales
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY visit_days) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT customer_id,
           (max(max(invoice_date)) OVER () - max(invoice_date))::INT AS recency_days,
           count(DISTINCT invoice_date) AS visit_days,
           round(sum(total), 2) AS revenue
    FROM sales
    WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
    GROUP BY customer_id
)
