SELECT customer_id, first_name, last_name, company AS company_name, city, state, country,
       postal_code AS zip_code, support_rep_id AS employee_id, eff_start_date,
       count(*) OVER (PARTITION BY customer_id) AS version_count
FROM customer_versions
QUALIFY eff_end_date IS NULL
