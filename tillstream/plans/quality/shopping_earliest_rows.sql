SELECT row_number() OVER (
           ORDER BY invoice_date, invoice_no, customer_id, gender, age, category, quantity, price,
                    payment_method, shopping_mall) - 1 AS row_index,
       *
FROM shopping_history
QUALIFY row_index < 10
