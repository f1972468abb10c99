SELECT id,
       nullif(full_name, '') AS full_name,
       nullif(address, '') AS address,
       nullif(source, '') AS source,
       nullif(state, '') AS state
FROM customer_accounts
