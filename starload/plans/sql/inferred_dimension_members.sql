WITH loadable AS (
    SELECT customer_id, artist_id, greatest(l.extract_date, i.extract_date) AS load_date
    FROM credited_lines l JOIN dated_invoices i USING (invoice_id)
    WHERE customer_id IS NOT NULL
),
needs (dimension, business_id, load_date, first_seen) AS (
    SELECT 'customer', customer_id, load_date, first_seen FROM loadable LEFT JOIN latest_customers USING (customer_id)
    UNION ALL
    SELECT 'artist', artist_id, load_date, first_seen FROM loadable LEFT JOIN latest_artists USING (artist_id)
)
SELECT dimension, business_id, min(load_date) AS inferred_on, first_seen AS resolved_on, count(*) AS early_lines
FROM needs
WHERE first_seen IS NULL OR first_seen > load_date
GROUP BY ALL
