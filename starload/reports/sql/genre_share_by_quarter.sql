SELECT *, CAST(revenue AS DOUBLE) / nullif(sum(revenue) OVER (PARTITION BY year_num, quarter_num), 0) AS revenue_share
FROM (
    SELECT year_num, quarter_num, genres.genre_id, genre_name,
           count(*) AS line_count, coalesce(sum(line_amt), 0) AS revenue
    FROM single_lines
    JOIN dated_invoices USING (invoice_id)
    LEFT JOIN tracks USING (track_id)
    LEFT JOIN genres ON genres.genre_id = tracks.genre_id
    GROUP BY ALL
)
