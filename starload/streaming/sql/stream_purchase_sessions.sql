WITH marked AS (
    SELECT *, invoice_date > lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date)
                  + INTERVAL 30 MINUTE AS after_pause
    FROM dated_invoices
    WHERE customer_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE after_pause) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS session_no
    FROM marked
)
SELECT customer_id, min(invoice_date) AS session_start, max(invoice_date) AS session_end,
       count(*) AS invoice_count, coalesce(sum(total), 0) AS revenue
FROM numbered
GROUP BY customer_id, session_no
