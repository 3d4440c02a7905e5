SELECT invoice_line_id, invoice_id, invoice_day AS full_date, year_num, 'Q' || quarter_num AS quarter_name,
       strftime(invoice_day, '%a') AS weekday_abbr, if(isodow(invoice_day) > 5, 'Y', 'N') AS is_weekend,
       artist_id, artist_name, customer_id, customer_name, city, country, total_sale_amt
FROM sales
