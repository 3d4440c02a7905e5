WITH sightings AS (
    SELECT customer_id, extract_date,
           [first_name, last_name, company, address, city, state, country, postal_code, phone, fax, email,
            CAST(support_rep_id AS VARCHAR)] AS cells
    FROM customer_rows
),
overwrites AS (
    SELECT * FROM sightings
    QUALIFY cells IS DISTINCT FROM coalesce(lag(cells) OVER (PARTITION BY customer_id ORDER BY extract_date), cells)
)
SELECT * EXCLUDE (extract_date, tracked_text, first_seen), first_seen AS inserted_on,
       (SELECT max(extract_date) FROM overwrites WHERE overwrites.customer_id = c.customer_id) AS updated_on
FROM latest_customers c
