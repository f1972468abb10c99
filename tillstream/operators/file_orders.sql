-- The rows of the orders file with types.
-- uses: typed_orders
SELECT * FROM typed_orders WHERE origin = 'file'
