WITH cells AS (
    SELECT customer_id, extract_date, column_name, cell
    FROM (SELECT * REPLACE (CAST(support_rep_id AS VARCHAR) AS support_rep_id) FROM customer_rows)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        first_name, last_name, company, address, city, state, country, postal_code, phone, fax, email, support_rep_id
    ))
)
SELECT customer_id, extract_date, column_name, lag(extract_date) OVER in_time AS previous_date,
       lag(cell) OVER in_time AS old_value, cell AS new_value
FROM cells
WINDOW in_time AS (PARTITION BY customer_id, column_name ORDER BY extract_date)
QUALIFY previous_date IS NOT NULL AND old_value IS DISTINCT FROM new_value
