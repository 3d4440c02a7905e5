SELECT artist_id, artist_name, if(eff_end_date IS NULL, 'Y', 'N') AS is_current, eff_start_date, eff_end_date,
       'STORE_DB' AS source_id, CAST(eff_start_date AS TIMESTAMP) AS date_to_warehouse
FROM artist_versions
