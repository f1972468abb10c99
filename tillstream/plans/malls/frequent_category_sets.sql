-- uses: basket_items
WITH RECURSIVE subsets AS (
    SELECT invoice_no, [category] AS categories FROM basket_items
    UNION ALL
    SELECT invoice_no, list_append(categories, category)
    FROM subsets
    JOIN basket_items USING (invoice_no)
    WHERE category > categories[-1]
),
counted AS (
    SELECT categories, count(*) AS basket_count,
           (SELECT count(DISTINCT invoice_no) FROM basket_items) AS all_baskets
    FROM subsets
    GROUP BY categories
)
SELECT categories, len(categories)::INT AS set_size, basket_count,
       basket_count / all_baskets AS support
FROM counted
WHERE basket_count >= 5 AND basket_count * 1000 >= all_baskets
