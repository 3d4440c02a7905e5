SELECT record_id, business_id AS customer_id, cells[2] AS first_name, cells[3] AS last_name, cells[4] AS company,
       cells[5] AS address, cells[6] AS city, cells[7] AS state, cells[8] AS country, cells[9] AS postal_code,
       cells[10] AS phone, cells[11] AS fax, cells[12] AS email, CAST(cells[13] AS BIGINT) AS support_rep_id
FROM valid_records
WHERE source_table = 'customer'
