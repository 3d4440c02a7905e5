SELECT load_date, invoice_line_id, invoice_id, date_dim_key, total_sale_amt
FROM (SELECT *, unnest([DATE '2024-01-01', DATE '2025-01-01']) AS load_date FROM sales)
WHERE known_on <= load_date
