SELECT invoice_line_id, invoice_id, customer_id, track_id, album_id, artist_id, genre_id, date_dim_key, line_amt
FROM single_lines
JOIN dated_invoices USING (invoice_id)
JOIN tracks USING (track_id)
JOIN albums USING (album_id)
WHERE customer_id IN (SELECT customer_id FROM customer_extracts)
  AND artist_id IN (SELECT artist_id FROM artist_extracts)
