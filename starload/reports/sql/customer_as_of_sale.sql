SELECT invoice_id, customer_id, invoice_day AS sale_date, eff_start_date,
       first_name, last_name, city, country, postal_code AS zip_code
FROM single_invoices JOIN customer_versions USING (customer_id)
WHERE invoice_day IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY invoice_id ORDER BY eff_start_date > invoice_day, abs(eff_start_date - invoice_day)
) = 1
