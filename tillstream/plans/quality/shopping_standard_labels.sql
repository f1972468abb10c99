-- uses: shopping_label_variants
SELECT line.* REPLACE (g.usual_spelling AS gender, c.usual_spelling AS category,
                       p.usual_spelling AS payment_method, m.usual_spelling AS shopping_mall),
       concat_ws(',', if(g.spelling <> g.usual_spelling, g.column_name, NULL),
                      if(c.spelling <> c.usual_spelling, c.column_name, NULL),
                      if(p.spelling <> p.usual_spelling, p.column_name, NULL),
                      if(m.spelling <> m.usual_spelling, m.column_name, NULL)) AS respelled
FROM shopping_history AS line
LEFT JOIN shopping_label_variants AS g ON g.column_name = 'gender' AND g.spelling = gender
LEFT JOIN shopping_label_variants AS c ON c.column_name = 'category' AND c.spelling = category
LEFT JOIN shopping_label_variants AS p
       ON p.column_name = 'payment_method' AND p.spelling = payment_method
LEFT JOIN shopping_label_variants AS m
       ON m.column_name = 'shopping_mall' AND m.spelling = shopping_mall
