SELECT invoice_line_id, invoice_id, known_on AS load_date,
       s.customer_id, c.eff_start_date AS customer_start, s.artist_id, a.eff_start_date AS artist_start,
       date_dim_key, total_sale_amt
FROM sales s
ASOF JOIN customer_versions c ON s.customer_id = c.customer_id AND known_on >= c.eff_start_date
ASOF JOIN artist_versions a ON s.artist_id = a.artist_id AND known_on >= a.eff_start_date
