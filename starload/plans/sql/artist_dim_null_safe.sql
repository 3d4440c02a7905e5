SELECT artist_id, CAST(row_number() OVER in_time AS INTEGER) AS version_no, artist_name,
       extract_date AS eff_start_date, lead(extract_date) OVER in_time AS eff_end_date,
       if(eff_end_date IS NULL, 'Y', 'N') AS is_current
FROM (
    SELECT * FROM artist_rows
    QUALIFY sighting = 1
         OR artist_name IS DISTINCT FROM lag(artist_name) OVER (PARTITION BY artist_id ORDER BY sighting)
)
WINDOW in_time AS (PARTITION BY artist_id ORDER BY extract_date)
