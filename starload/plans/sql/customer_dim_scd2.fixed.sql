SELECT customer_id, first_name, last_name, company AS company_name, city, state, country,
       postal_code AS zip_code, support_rep_id AS employee_id, sha256(tracked_text) AS row_hash,
       if(eff_end_date IS NULL, 'Y', 'N') AS is_active, eff_start_date, eff_end_date,
       'STORE_DB' AS source_id, CAST(eff_start_date AS TIMESTAMP) AS date_to_warehouse
FROM customer_versions
