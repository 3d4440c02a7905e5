WITH month_ends AS (
    SELECT DISTINCT last_day(unnest(generate_series(min(extract_date), max(extract_date), INTERVAL 1 DAY)))
        AS month_end
    FROM customer_extracts
),
known AS (
    SELECT month_end, country, min(extract_date) OVER so_far AS first_seen
    FROM month_ends JOIN customer_rows ON extract_date <= month_end
    WINDOW so_far AS (PARTITION BY month_end, customer_id)
    QUALIFY extract_date = max(extract_date) OVER so_far
)
SELECT month_end, country, count(*) AS customer_count,
       count(*) FILTER (WHERE last_day(first_seen) = month_end) AS new_customers
FROM known
GROUP BY month_end, country
