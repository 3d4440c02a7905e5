WITH every_load AS (
    SELECT customer_id, extract_date, tracked_text, city, country
    FROM (
        SELECT customer_id, unnest((SELECT list(DISTINCT extract_date) FROM customer_rows)) AS extract_date
        FROM latest_customers
    )
    LEFT JOIN customer_rows USING (customer_id, extract_date)
),
turns AS (
    SELECT * FROM every_load
    QUALIFY tracked_text IS DISTINCT FROM lag(tracked_text) OVER (PARTITION BY customer_id ORDER BY extract_date)
)
SELECT customer_id, extract_date AS eff_start_date, lead(extract_date) OVER in_time AS eff_end_date,
       CASE WHEN lead(tracked_text) OVER in_time IS NOT NULL THEN 'changed'
            WHEN eff_end_date IS NOT NULL THEN 'deleted' END AS end_reason,
       if(eff_end_date IS NULL, 'Y', 'N') AS is_active, city, country
FROM turns
WINDOW in_time AS (PARTITION BY customer_id ORDER BY extract_date)
QUALIFY tracked_text IS NOT NULL
