SELECT artist_id, year_num
FROM credited_lines JOIN dated_invoices USING (invoice_id)
WHERE customer_id IS NOT NULL
GROUP BY artist_id, ROLLUP (year_num)
