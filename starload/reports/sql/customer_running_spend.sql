SELECT invoice_id, customer_id, row_number() OVER in_time AS purchase_no,
       CAST(invoice_day - lag(invoice_day) OVER in_time AS INTEGER) AS days_since_previous,
       coalesce(sum(total) OVER in_time, 0) AS spend_to_date
FROM dated_invoices
WHERE customer_id IS NOT NULL
WINDOW in_time AS (PARTITION BY customer_id ORDER BY invoice_date, invoice_id)
