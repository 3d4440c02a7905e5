WITH grid AS (
    SELECT billing_country, DATE '2024-10-01' + CAST(unnest(range(92)) AS INTEGER) AS invoice_day
    FROM (
        SELECT DISTINCT billing_country FROM dated_invoices
        WHERE billing_country IS NOT NULL AND invoice_day BETWEEN DATE '2022-01-01' AND DATE '2024-09-30'
    )
)
SELECT billing_country, invoice_day AS full_date, count(invoice_id) AS actual_invoices
FROM grid LEFT JOIN dated_invoices USING (billing_country, invoice_day)
GROUP BY ALL
