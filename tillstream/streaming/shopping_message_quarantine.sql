-- uses: shopping_events
SELECT partition_id, msg_offset,
       CASE
           WHEN payload_bytes = 0 THEN 'empty'
           WHEN NOT is_object THEN 'malformed'
           WHEN (kinds['age'] <> 'null' AND age IS NULL)
               OR (kinds['quantity'] <> 'null' AND quantity IS NULL)
               OR (kinds['price'] <> 'null' AND price IS NULL)
               OR (kinds['invoice_date'] <> 'null' AND invoice_date IS NULL) THEN 'bad_type'
           WHEN invoice_no IS NULL OR quantity IS NULL OR price IS NULL OR isnan(price)
               OR invoice_date IS NULL THEN 'missing_required'
       END AS reason,
       payload_bytes
FROM shopping_events
WHERE reason IS NOT NULL
