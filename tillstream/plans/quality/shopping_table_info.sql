SELECT unnest(['invoice_no', 'customer_id', 'gender', 'age', 'category', 'quantity', 'price',
               'payment_method', 'invoice_date', 'shopping_mall']) AS column_name,
       unnest(range(10))::INT AS position,
       unnest(['string', 'string', 'string', 'int', 'string', 'int', 'float',
               'string', 'date', 'string']) AS data_type,
       unnest([count(invoice_no), count(customer_id), count(gender), count(age), count(category),
               count(quantity), count(price) FILTER (NOT isnan(price)), count(payment_method),
               count(invoice_date), count(shopping_mall)]) AS non_null_count,
       count(*) AS row_count
FROM shopping_history
