WITH line_sums AS (
    SELECT invoice_id, count(*) AS lines, sum(line_amt) AS amount, bool_or(line_amt IS NULL) AS has_null
    FROM single_lines
    WHERE invoice_id IS NOT NULL
    GROUP BY invoice_id
)
SELECT invoice_id,
       CASE WHEN extract_date IS NULL THEN 'no_invoice'
            WHEN lines IS NULL THEN 'no_lines'
            WHEN total IS NULL THEN 'null_total'
            WHEN has_null THEN 'null_line'
            WHEN total <> amount THEN 'mismatch' END AS status,
       total, coalesce(lines, 0) AS line_count, coalesce(amount, 0) AS line_sum, total - line_sum AS difference
FROM single_invoices FULL JOIN line_sums USING (invoice_id)
WHERE status IS NOT NULL
