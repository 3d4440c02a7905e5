WITH quarters AS (
    SELECT artist_id, year_num, quarter_num, date_trunc('quarter', invoice_day) AS first_day,
           coalesce(sum(line_amt), 0) AS revenue
    FROM credited_lines JOIN dated_invoices USING (invoice_id)
    GROUP BY ALL
)
SELECT q.artist_id, q.year_num, q.quarter_num, q.revenue,
       coalesce(previous.revenue, 0) AS previous_revenue, coalesce(year_ago.revenue, 0) AS year_ago_revenue,
       CASE WHEN year_ago.revenue > 0 THEN CAST(q.revenue - year_ago.revenue AS DOUBLE) / year_ago.revenue END
           AS year_growth
FROM quarters q
LEFT JOIN quarters previous
    ON previous.artist_id = q.artist_id AND previous.first_day = q.first_day - INTERVAL 3 MONTH
LEFT JOIN quarters year_ago
    ON year_ago.artist_id = q.artist_id AND year_ago.first_day = q.first_day - INTERVAL 1 YEAR
