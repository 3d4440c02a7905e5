SELECT invoice_day AS full_date, billing_country, count(*) AS invoice_count, coalesce(sum(total), 0) AS revenue,
       count(*) FILTER (WHERE total < 0) AS refund_count
FROM dated_invoices
GROUP BY ALL
