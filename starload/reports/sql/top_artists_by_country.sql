SELECT country, year_num,
       CAST(row_number() OVER (PARTITION BY country, year_num ORDER BY revenue DESC, artist_id) AS INTEGER)
           AS chart_position,
       artist_id, artist_name, revenue, line_count
FROM (
    SELECT country, year_num, artist_id, artist_name, coalesce(sum(line_amt), 0) AS revenue, count(*) AS line_count
    FROM sales GROUP BY ALL
)
QUALIFY chart_position <= 10
