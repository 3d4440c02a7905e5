SELECT invoice_line_id, invoice_day AS full_date, year_num, 'Q' || quarter_num AS quarter_name,
       artist_name, customer_name, country, total_sale_amt
FROM sales
ORDER BY invoice_day DESC, invoice_id, invoice_line_id
LIMIT 10
