WITH staged_customers AS (
    SELECT DISTINCT customer_id FROM fitting_customers
    WHERE extract_date = (SELECT max(extract_date) FROM customer_extracts)
),
staged_artists AS (
    SELECT DISTINCT artist_id FROM fitting_artists
    WHERE extract_date = (SELECT max(extract_date) FROM artist_extracts)
),
facts AS (
    SELECT DISTINCT invoice_line_id
    FROM invoice_lines
    JOIN fitting_invoices USING (invoice_id)
    JOIN staged_customers USING (customer_id)
    JOIN fitting_albums ON album_id = track_id
    JOIN staged_artists USING (artist_id)
    WHERE year(invoice_date) BETWEEN 2000 AND 2099
)
SELECT * FROM (
    VALUES ('ARTIST_DIM', (SELECT count(*) FROM staged_artists)),
           ('CUSTOMER_DIM', (SELECT count(*) FROM staged_customers)),
           ('DATE_DIM', DATE '2100-01-01' - DATE '2000-01-01'),
           ('SALES_FACT', (SELECT count(*) FROM facts)),
           ('TIME_DIM', 24 * 60)
) AS counts (table_name, row_count)
