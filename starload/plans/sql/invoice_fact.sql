SELECT invoice_id, i.customer_id,
       (SELECT coalesce(max(eff_start_date) FILTER (eff_start_date <= i.invoice_day), min(eff_start_date))
        FROM customer_versions v WHERE v.customer_id = i.customer_id) AS customer_start,
       invoice_day AS full_date, strftime(invoice_date, '%H:%M') AS time_24_hr, total AS total_sale_amt,
       coalesce(line_count, 0) AS line_count, CAST(coalesce(line_sum, 0) AS DECIMAL(38, 2)) AS line_sum
FROM dated_invoices i
LEFT JOIN (
    SELECT invoice_id, count(*) AS line_count, sum(line_amt) AS line_sum FROM single_lines GROUP BY invoice_id
) USING (invoice_id)
WHERE i.customer_id IS NOT NULL
