WITH orphans (relation, missing_id, row_id) AS (
    SELECT 'invoice_customer', customer_id, invoice_id
    FROM single_invoices ANTI JOIN customer_extracts USING (customer_id)
    UNION ALL
    SELECT 'line_invoice', invoice_id, invoice_line_id FROM single_lines ANTI JOIN invoices USING (invoice_id)
    UNION ALL
    SELECT 'line_album', track_id, invoice_line_id FROM single_lines ANTI JOIN albums ON album_id = track_id
    UNION ALL
    SELECT 'album_artist', artist_id, album_id FROM albums ANTI JOIN artist_extracts USING (artist_id)
)
SELECT relation, missing_id, count(*) AS row_count, min(row_id) AS first_row_id FROM orphans GROUP BY ALL
