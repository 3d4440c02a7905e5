SELECT year_num, 'Q' || quarter_num AS quarter_name, CAST(isodow(invoice_day) % 7 AS INTEGER) AS weekday_num,
       strftime(invoice_day, '%a') AS weekday_abbr, if(isodow(invoice_day) > 5, 'Y', 'N') AS is_weekend,
       count(*) AS invoice_count, CAST(sum(lines) AS BIGINT) AS line_count, coalesce(sum(total), 0) AS revenue
FROM dated_invoices JOIN (SELECT invoice_id, count(*) AS lines FROM sales GROUP BY ALL) USING (invoice_id)
GROUP BY ALL
