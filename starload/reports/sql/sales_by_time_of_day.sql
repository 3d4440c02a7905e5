WITH slots AS (
    SELECT CAST(tick AS INTEGER) AS time_key, unnest(['Y', 'N']) AS is_weekend,
           strftime(TIMESTAMP '2000-01-01' + to_minutes(tick), '%H:%M') AS time_24_hr
    FROM range(24 * 60) AS minutes (tick)
)
SELECT time_key, is_weekend, time_24_hr, count(invoice_id) AS invoice_count, coalesce(sum(total), 0) AS revenue
FROM slots
LEFT JOIN dated_invoices
    ON time_24_hr = strftime(invoice_date, '%H:%M') AND is_weekend = if(isodow(invoice_day) > 5, 'Y', 'N')
GROUP BY ALL
