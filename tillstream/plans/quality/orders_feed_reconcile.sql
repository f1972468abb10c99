-- uses: typed_orders
SELECT order_id,
       CASE
           WHEN topic_messages = 0 THEN 'missing_in_topic'
           WHEN file_rows = 0 THEN 'missing_in_file'
           WHEN file_totals <> topic_totals THEN 'total_differs'
           WHEN file_rows <> topic_messages THEN 'count_differs'
       END AS status,
       file_rows, topic_messages
FROM (
    SELECT order_id,
           count(*) FILTER (origin = 'file') AS file_rows,
           count(*) FILTER (origin = 'topic') AS topic_messages,
           list_sort(list_distinct(list(total) FILTER (origin = 'file'))) AS file_totals,
           list_sort(list_distinct(list(total) FILTER (origin = 'topic'))) AS topic_totals
    FROM typed_orders
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
WHERE status IS NOT NULL
