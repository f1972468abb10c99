-- The distinct categories of each invoice.
SELECT DISTINCT invoice_no, category
FROM shopping_history
WHERE invoice_no IS NOT NULL AND category IS NOT NULL
