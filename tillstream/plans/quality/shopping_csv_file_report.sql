-- uses: accepted_lines
SELECT file_name,
       bool_or(line_no = 1 AND line_text = 'invoice_no,customer_id,gender,age,category,quantity,'
               || 'price,payment_method,invoice_date,shopping_mall') AS header_ok,
       count(*) AS line_count,
       count(*) FILTER (line_no <> 1 AND line_text = '') AS empty_lines,
       count(accepted.line_no) AS accepted_lines,
       count(*) FILTER (line_no <> 1 AND line_text <> '') - count(accepted.line_no)
           AS rejected_lines,
       count(date_text) - count(invoice_date) AS bad_dates,
       min(invoice_date) AS first_date,
       max(invoice_date) AS last_date
FROM shopping_csv_lines
LEFT JOIN accepted_lines AS accepted USING (file_name, line_no)
GROUP BY file_name
