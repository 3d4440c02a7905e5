SELECT customer_id, eff_start_date, eff_end_date, if(eff_end_date IS NULL, 'Y', 'N') AS is_active,
       city, country, sha256(tracked_text) AS row_hash
FROM customer_versions
