WITH paths AS (
    SELECT line_amt, by_number.artist_id AS direct, by_track.artist_id AS bridged
    FROM single_lines
    LEFT JOIN tracks USING (track_id)
    LEFT JOIN albums by_number ON by_number.album_id = single_lines.track_id
    LEFT JOIN albums by_track ON by_track.album_id = tracks.album_id
),
directly AS (
    SELECT direct AS artist_id, count(*) AS lines, sum(line_amt) AS amount,
           count(*) FILTER (WHERE direct = bridged) AS agreed
    FROM paths GROUP BY ALL
),
by_bridge AS (SELECT bridged AS artist_id, count(*) AS lines, sum(line_amt) AS amount FROM paths GROUP BY ALL)
SELECT artist_id, coalesce(d.lines, 0) AS direct_lines, coalesce(d.amount, 0) AS direct_amount,
       coalesce(b.lines, 0) AS bridged_lines, coalesce(b.amount, 0) AS bridged_amount,
       coalesce(agreed, 0) AS agreed_lines
FROM directly d FULL JOIN by_bridge b USING (artist_id)
WHERE artist_id IS NOT NULL
