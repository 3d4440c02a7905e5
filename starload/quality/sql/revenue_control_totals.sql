SELECT CAST(date_trunc('month', invoice_day) AS DATE) AS month_start,
       count(*) AS source_invoices, coalesce(sum(total), 0) AS source_total,
       count(facts) AS loaded_invoices, coalesce(sum(total) FILTER (WHERE facts > 0), 0) AS loaded_total,
       source_total - loaded_total AS dropped_total,
       CAST(coalesce(sum(facts), 0) AS BIGINT) AS fact_rows, coalesce(sum(repeated_total), 0) AS fact_total
FROM single_invoices
LEFT JOIN (
    SELECT invoice_id, count(*) AS facts, sum(total_sale_amt) AS repeated_total FROM sales GROUP BY invoice_id
) USING (invoice_id)
GROUP BY month_start
