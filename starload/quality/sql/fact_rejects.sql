SELECT invoice_line_id, l.invoice_id, track_id,
       CASE WHEN i.invoice_id IS NULL THEN 'no_invoice'
            WHEN album_id IS NULL THEN 'no_album'
            WHEN c.customer_id IS NULL THEN 'no_customer'
            WHEN a.artist_id IS NULL THEN 'no_artist'
            ELSE 'no_date' END AS reason,
       line_amt
FROM single_lines l
LEFT JOIN single_invoices i ON i.invoice_id = l.invoice_id
LEFT JOIN albums ON album_id = track_id
LEFT JOIN latest_customers c ON c.customer_id = i.customer_id
LEFT JOIN latest_artists a ON a.artist_id = albums.artist_id
WHERE invoice_line_id NOT IN (SELECT invoice_line_id FROM sales)
