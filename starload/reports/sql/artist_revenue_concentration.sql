SELECT *, row_number() OVER best_first AS revenue_rank, sum(revenue) OVER best_first AS cumulative_revenue,
       CAST(cumulative_revenue AS DOUBLE) / nullif(sum(revenue) OVER (), 0) AS cumulative_share
FROM (
    SELECT artist_id, count(invoice_line_id) AS line_count, coalesce(sum(line_amt), 0) AS revenue
    FROM albums LEFT JOIN single_lines ON album_id = track_id
    WHERE artist_id IS NOT NULL
    GROUP BY artist_id
)
WINDOW best_first AS (ORDER BY revenue DESC, artist_id)
