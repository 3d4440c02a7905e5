WITH slots AS (
    SELECT tick, TIMESTAMP '2000-01-01' + to_seconds(tick) AS clock FROM range(24 * 60 * 60) AS seconds (tick)
)
SELECT CAST(tick AS INTEGER) AS time_key, hour(clock) AS hour_num, minute(clock) AS minute_num,
       second(clock) AS second_num, strftime(clock, '%H:%M:%S') AS time_24_hr,
       count(invoice_id) AS invoice_count, coalesce(sum(total), 0) AS revenue
FROM slots LEFT JOIN dated_invoices ON strftime(clock, '%H:%M:%S') = strftime(invoice_date, '%H:%M:%S')
GROUP BY ALL
