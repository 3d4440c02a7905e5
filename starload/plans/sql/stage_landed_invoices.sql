SELECT record_id, business_id AS invoice_id, CAST(cells[2] AS BIGINT) AS customer_id,
       CAST(cells[3] AS TIMESTAMP) AS invoice_date, cells[4] AS billing_address, cells[5] AS billing_city,
       cells[6] AS billing_state, cells[7] AS billing_country, cells[8] AS billing_postal_code,
       CAST(cells[9] AS DECIMAL(10, 2)) AS total
FROM valid_records
WHERE source_table = 'invoice'
