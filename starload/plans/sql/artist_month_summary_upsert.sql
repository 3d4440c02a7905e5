SELECT artist_id, CAST(date_trunc('month', invoice_day) AS DATE) AS month_start,
       count(*) AS line_count, coalesce(sum(line_amt), 0) AS revenue,
       min(greatest(l.extract_date, i.extract_date)) AS first_load,
       max(greatest(l.extract_date, i.extract_date)) AS last_load
FROM credited_lines l JOIN dated_invoices i USING (invoice_id)
GROUP BY ALL
