WITH staged (table_name, texts, others) AS (
    SELECT 'genres', [genre_name], [genre_id] FROM fitting_genres
    UNION ALL SELECT 'artist_extracts', [artist_name], [artist_id] FROM fitting_artists
    UNION ALL SELECT 'albums', [title], [artist_id] FROM fitting_albums
    UNION ALL
    SELECT 'customer_extracts',
           [first_name, last_name, company, address, city, state, country, postal_code, phone, fax, email],
           [support_rep_id]
    FROM fitting_customers
    UNION ALL
    SELECT 'invoices', [billing_address, billing_city, billing_state, billing_country, billing_postal_code],
           [customer_id, year(invoice_date), sign(total)]
    FROM fitting_invoices
    UNION ALL SELECT 'invoice_lines', [], [invoice_id, track_id, sign(unit_price), quantity] FROM invoice_lines
),
source (table_name, rows_read) AS (
    SELECT 'genres', count(*) FROM genres
    UNION ALL SELECT 'artist_extracts', count(*) FROM artist_extracts
    UNION ALL SELECT 'albums', count(*) FROM albums
    UNION ALL SELECT 'customer_extracts', count(*) FROM customer_extracts
    UNION ALL SELECT 'invoices', count(*) FROM invoices
    UNION ALL SELECT 'invoice_lines', count(*) FROM invoice_lines
)
SELECT table_name, rows_read, count(others) AS rows_staged, rows_read - count(others) AS rows_quarantined,
       CAST(coalesce(sum(len(texts) - list_count(texts) + len(others) - list_count(others)), 0) AS BIGINT)
           AS null_values,
       CAST(coalesce(sum(list_sum([length(text) FOR text IN texts])), 0) AS BIGINT) AS text_length
FROM source LEFT JOIN staged USING (table_name)
GROUP BY table_name, rows_read
