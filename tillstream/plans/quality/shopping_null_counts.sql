-- uses: shopping_table_info
SELECT column_name,
       row_count - non_null_count AS null_count,
       null_count / nullif(row_count, 0) AS null_share
FROM shopping_table_info
