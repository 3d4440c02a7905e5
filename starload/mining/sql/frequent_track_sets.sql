WITH singles AS (
    SELECT * FROM (
        SELECT DISTINCT invoice_id, track_id FROM invoice_lines WHERE invoice_id IS NOT NULL AND track_id IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY track_id) >= 20
),
pairs AS (
    SELECT a.invoice_id, [a.track_id, b.track_id] AS tracks
    FROM singles a JOIN singles b ON a.invoice_id = b.invoice_id AND a.track_id < b.track_id
    QUALIFY count(*) OVER (PARTITION BY a.track_id, b.track_id) >= 20
),
triples AS (
    SELECT a.invoice_id, list_append(a.tracks, b.track_id) AS tracks
    FROM pairs a JOIN singles b ON a.invoice_id = b.invoice_id AND a.tracks[-1] < b.track_id
    QUALIFY count(*) OVER (PARTITION BY a.tracks, b.track_id) >= 20
),
quadruples AS (
    SELECT a.invoice_id, list_append(a.tracks, b.track_id) AS tracks
    FROM triples a JOIN singles b ON a.invoice_id = b.invoice_id AND a.tracks[-1] < b.track_id
    QUALIFY count(*) OVER (PARTITION BY a.tracks, b.track_id) >= 20
)
SELECT array_to_string(tracks, ',') AS track_ids, CAST(len(tracks) AS INTEGER) AS set_size, count(*) AS basket_count
FROM (SELECT * FROM pairs UNION ALL SELECT * FROM triples UNION ALL SELECT * FROM quadruples)
GROUP BY tracks
