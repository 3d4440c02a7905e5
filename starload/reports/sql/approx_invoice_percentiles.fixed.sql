SELECT billing_country, year_num, count(*) AS invoice_count FROM dated_invoices WHERE total IS NOT NULL GROUP BY ALL
