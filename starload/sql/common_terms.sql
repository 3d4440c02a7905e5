-- Terms that the statements of all jobs share. A statement pays only for those it uses.
WITH RECURSIVE
single_invoices AS (
    SELECT DISTINCT *, CAST(invoice_date AS DATE) AS invoice_day FROM invoices
),
dated_invoices AS (
    SELECT *, CAST(strftime(invoice_day, '%Y%m%d') AS BIGINT) AS date_dim_key,
           CAST(year(invoice_day) AS INTEGER) AS year_num, CAST(quarter(invoice_day) AS INTEGER) AS quarter_num
    FROM single_invoices
    WHERE year(invoice_date) BETWEEN 2000 AND 2099
),
single_lines AS (
    SELECT DISTINCT *, CAST(unit_price AS DECIMAL(38, 2)) * quantity AS line_amt FROM invoice_lines
),
customer_rows AS (
    SELECT DISTINCT *,
           concat(first_name, '|', last_name, '|', company, '|', city, '|', state, '|', country, '|', postal_code)
               AS tracked_text
    FROM customer_extracts
),
artist_rows AS (
    SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY extract_date) AS sighting
    FROM (SELECT DISTINCT * FROM artist_extracts)
),
latest_customers AS (
    SELECT *, min(extract_date) OVER (PARTITION BY customer_id) AS first_seen
    FROM customer_rows
    QUALIFY extract_date = max(extract_date) OVER (PARTITION BY customer_id)
),
latest_artists AS (
    SELECT *, min(extract_date) OVER (PARTITION BY artist_id) AS first_seen
    FROM artist_rows
    QUALIFY extract_date = max(extract_date) OVER (PARTITION BY artist_id)
),
customer_versions AS (
    SELECT *, extract_date AS eff_start_date,
           lead(extract_date) OVER (PARTITION BY customer_id ORDER BY extract_date) AS eff_end_date
    FROM (
        SELECT * FROM customer_rows
        QUALIFY tracked_text IS DISTINCT FROM lag(tracked_text) OVER (PARTITION BY customer_id ORDER BY extract_date)
    )
),
artist_states AS (
    SELECT artist_id, sighting, artist_name, extract_date AS eff_start_date FROM artist_rows WHERE sighting = 1
    UNION ALL
    SELECT held.artist_id, seen.sighting,
           CASE WHEN held.artist_name <> seen.artist_name THEN seen.artist_name ELSE held.artist_name END,
           CASE WHEN held.artist_name <> seen.artist_name THEN seen.extract_date ELSE held.eff_start_date END
    FROM artist_states held
    JOIN artist_rows seen ON seen.artist_id = held.artist_id AND seen.sighting = held.sighting + 1
),
artist_versions AS (
    SELECT *, lead(eff_start_date) OVER (PARTITION BY artist_id ORDER BY eff_start_date) AS eff_end_date
    FROM (SELECT DISTINCT artist_id, artist_name, eff_start_date FROM artist_states)
),
credited_lines AS (
    SELECT single_lines.*, artist_id FROM single_lines JOIN albums ON album_id = track_id WHERE artist_id IS NOT NULL
),
artist_baskets AS (
    SELECT DISTINCT invoice_id, artist_id FROM credited_lines WHERE invoice_id IS NOT NULL
),
sales AS (
    SELECT l.invoice_line_id, invoice_id, customer_id, artist_id, l.line_amt,
           i.invoice_day, i.date_dim_key, i.year_num, i.quarter_num, i.total AS total_sale_amt,
           c.first_name || ' ' || c.last_name AS customer_name, c.city, c.country, a.artist_name,
           greatest(l.extract_date, i.extract_date, c.first_seen, a.first_seen) AS known_on
    FROM credited_lines l
    JOIN dated_invoices i USING (invoice_id)
    JOIN latest_customers c USING (customer_id)
    JOIN latest_artists a USING (artist_id)
),
invoices_with_customer_then AS (
    SELECT i.*, c.country, c.support_rep_id
    FROM dated_invoices i JOIN customer_rows c USING (customer_id)
    QUALIFY row_number() OVER (
        PARTITION BY invoice_id ORDER BY c.extract_date > invoice_day, abs(c.extract_date - invoice_day)
    ) = 1
),
buying_habits AS (
    SELECT customer_id, CAST(DATE '2025-01-01' - max(invoice_day) AS INTEGER) AS recency_days,
           count(*) AS invoice_count, coalesce(sum(total), 0) AS spend
    FROM dated_invoices
    WHERE customer_id IS NOT NULL AND year_num <= 2024
    GROUP BY customer_id
),
-- The landing format: each table's columns in order, as a type or a greatest length.
landed_layouts (source_table, columns) AS (
    VALUES
        ('genre', ['genre_id id', 'genre_name 120']),
        ('artist', ['artist_id id', 'artist_name 120']),
        ('album', ['album_id id', 'title 160', 'artist_id id']),
        ('customer', ['customer_id id', 'first_name 40', 'last_name 20', 'company 80', 'address 70', 'city 40',
                      'state 40', 'country 40', 'postal_code 10', 'phone 24', 'fax 24', 'email 60',
                      'support_rep_id id']),
        ('invoice', ['invoice_id id', 'customer_id id', 'invoice_date time', 'billing_address 70',
                     'billing_city 40', 'billing_state 40', 'billing_country 40', 'billing_postal_code 10',
                     'total money']),
        ('invoice_line', ['invoice_line_id id', 'invoice_id id', 'track_id id', 'unit_price money', 'quantity id'])
),
split_records AS (
    SELECT *,
           CASE WHEN regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') THEN [
               CASE WHEN written LIKE '"%' THEN replace(substr(written, 2, length(written) - 2), '""', '"')
                    ELSE nullif(written, '') END
               FOR written IN regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1)
           ] END AS fields
    FROM landed_records LEFT JOIN landed_layouts USING (source_table)
),
landed_cells AS (
    SELECT record_id, place, fields[place] AS cell,
           split_part(columns[place], ' ', 1) AS column_name, split_part(columns[place], ' ', 2) AS kind
    FROM (SELECT *, generate_subscripts(columns, 1) AS place FROM split_records WHERE len(fields) = len(columns))
),
landed_faults AS (
    SELECT record_id,
           arg_min(column_name, place) FILTER (WHERE NOT CASE kind
               WHEN 'id' THEN regexp_full_match(cell, '-?[0-9]{1,18}')
               WHEN 'money' THEN regexp_full_match(cell, '-?[0-9]{1,8}([.][0-9]{1,2})?')
               WHEN 'time' THEN cell >= '0001' AND length(cell) = 19
                   AND cell = coalesce(CAST(TRY_CAST(cell AS TIMESTAMP) AS VARCHAR), '')
           END) AS misshapen,
           arg_min(column_name, place) FILTER (WHERE length(cell) > TRY_CAST(kind AS INTEGER)) AS overlong
    FROM landed_cells
    GROUP BY record_id
),
judged_records AS (
    SELECT record_id, file_name, source_table, fields, coalesce(misshapen, overlong) AS bad_column,
           CASE WHEN columns IS NULL THEN 'unknown_table'
                WHEN fields IS NULL THEN 'malformed'
                WHEN len(fields) <> len(columns) THEN 'field_count'
                WHEN misshapen IS NOT NULL THEN 'bad_value'
                WHEN overlong IS NOT NULL THEN 'too_long'
                ELSE 'valid' END AS verdict
    FROM split_records LEFT JOIN landed_faults USING (record_id)
),
valid_records AS (
    SELECT record_id, source_table, TRY_CAST(any_value(fields[1]) AS BIGINT) AS business_id,
           list(CASE kind WHEN 'id' THEN CAST(TRY_CAST(cell AS BIGINT) AS VARCHAR)
                          WHEN 'money' THEN CAST(TRY_CAST(cell AS DECIMAL(10, 2)) AS VARCHAR)
                          ELSE cell END ORDER BY place) AS cells
    FROM judged_records JOIN landed_cells USING (record_id)
    WHERE verdict = 'valid'
    GROUP BY record_id, source_table
),
-- The extracted rows whose text is no longer than declared.
fitting_genres AS (SELECT * FROM genres WHERE (length(genre_name) > 120) IS NOT TRUE),
fitting_artists AS (SELECT * FROM artist_extracts WHERE (length(artist_name) > 120) IS NOT TRUE),
fitting_albums AS (SELECT * FROM albums WHERE (length(title) > 160) IS NOT TRUE),
fitting_customers AS (
    SELECT * FROM customer_extracts
    WHERE (length(first_name) > 40 OR length(last_name) > 20 OR length(company) > 80 OR length(address) > 70
           OR length(city) > 40 OR length(state) > 40 OR length(country) > 40 OR length(postal_code) > 10
           OR length(phone) > 24 OR length(fax) > 24 OR length(email) > 60) IS NOT TRUE
),
fitting_invoices AS (
    SELECT * FROM invoices
    WHERE (length(billing_address) > 70 OR length(billing_city) > 40 OR length(billing_state) > 40
           OR length(billing_country) > 40 OR length(billing_postal_code) > 10) IS NOT TRUE
)
