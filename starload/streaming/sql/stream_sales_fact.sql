SELECT invoice_line_id, invoice_id, customer_id, artist_id, date_dim_key, total_sale_amt FROM sales
