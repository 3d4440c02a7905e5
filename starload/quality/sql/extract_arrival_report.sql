WITH described AS (
    SELECT extract_date,
           (SELECT count(*) FROM invoices copy WHERE copy.invoice_id = i.invoice_id) AS copies,
           invoice_day < (SELECT max(extract_date) FROM invoices other WHERE other.extract_date < i.extract_date)
               AS late,
           customer_id IS NOT NULL AND NOT EXISTS (
               SELECT 1 FROM customer_extracts c
               WHERE c.customer_id = i.customer_id AND c.extract_date <= i.extract_date
           ) AS pending,
           (SELECT count(*) FROM single_lines l WHERE l.invoice_id = i.invoice_id AND l.extract_date < i.extract_date)
               AS lines_before,
           (SELECT count(*) FROM single_lines l WHERE l.invoice_id = i.invoice_id AND l.extract_date > i.extract_date)
               AS lines_after
    FROM single_invoices i
)
SELECT extract_date, count(*) AS invoice_count, CAST(sum(copies - 1) AS BIGINT) AS repeated_rows,
       count(*) FILTER (WHERE late) AS late_invoices, count(*) FILTER (WHERE pending) AS pending_invoices,
       CAST(sum(lines_before) AS BIGINT) AS early_lines, CAST(sum(lines_after) AS BIGINT) AS late_lines
FROM described
GROUP BY extract_date
