SELECT invoice_line_id, invoice_id, extract_date,
       row_number() OVER (ORDER BY extract_date, invoice_id NULLS LAST, invoice_line_id) AS sales_key
FROM single_lines
