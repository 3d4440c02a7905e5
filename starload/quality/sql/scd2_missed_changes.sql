SELECT * FROM (
    SELECT 'customer' AS dimension, customer_id AS business_id,
           unnest(['first_name', 'last_name', 'company', 'city', 'state', 'country', 'postal_code',
                   'support_rep_id']) AS column_name,
           unnest([v.first_name, v.last_name, v.company, v.city, v.state, v.country, v.postal_code,
                   CAST(v.support_rep_id AS VARCHAR)]) AS stored_value,
           unnest([c.first_name, c.last_name, c.company, c.city, c.state, c.country, c.postal_code,
                   CAST(c.support_rep_id AS VARCHAR)]) AS source_value
    FROM customer_versions v JOIN latest_customers c USING (customer_id)
    WHERE eff_end_date IS NULL
    UNION ALL
    SELECT 'artist', artist_id, 'artist_name', v.artist_name, a.artist_name
    FROM artist_versions v JOIN latest_artists a USING (artist_id)
    WHERE eff_end_date IS NULL
)
WHERE stored_value IS DISTINCT FROM source_value
