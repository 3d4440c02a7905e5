SELECT invoice_id, date_dim_key, total_sale_amt, invoice_id AS source_id,
       TIMESTAMP '2025-01-01 00:00:00' AS date_to_warehouse, invoice_line_id, customer_id, artist_id
FROM sales
