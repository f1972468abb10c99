-- uses: accepted_lines
SELECT row_number() OVER (ORDER BY invoice_date NULLS LAST, file_name, line_no) - 1 AS row_index,
       * EXCLUDE (date_text)
FROM accepted_lines
