SELECT date_dim_key AS date_key, invoice_day AS full_date,
       CAST(date_dim_key % 100 AS INTEGER) AS day_num,
       strftime(invoice_day, '%a') AS weekday_abbr,
       CAST(strftime(invoice_day, '%w') AS INTEGER) AS weekday_num,
       CAST(strftime(invoice_day, '%j') AS INTEGER) AS day_of_year_num,
       CAST(strftime(invoice_day, '%V') AS INTEGER) AS week_of_year,
       CAST(strftime(invoice_day, '%m') AS INTEGER) AS month_num,
       strftime(invoice_day, '%b') AS month_abbr,
       quarter_num, 'Q' || quarter_num AS quarter_name, year_num,
       CAST(strftime(invoice_day, '%Y-%m-01') AS DATE) AS first_day_of_month,
       last_day(invoice_day) AS last_day_of_month,
       if(isodow(invoice_day) > 5, 'Y', 'N') AS is_weekend,
       count(*) AS invoice_count, CAST(sum(lines) AS BIGINT) AS line_count, coalesce(sum(total), 0) AS revenue
FROM dated_invoices JOIN (SELECT invoice_id, count(*) AS lines FROM sales GROUP BY ALL) USING (invoice_id)
GROUP BY ALL
