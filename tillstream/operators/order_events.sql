-- The order messages with types.
-- uses: typed_orders
SELECT * FROM typed_orders WHERE origin = 'topic'
