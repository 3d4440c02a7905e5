WITH stored AS (SELECT * FROM customer_rows WHERE extract_date = (SELECT min(extract_date) FROM customer_rows)),
incoming AS (SELECT * FROM customer_rows WHERE extract_date = (SELECT max(extract_date) FROM customer_rows))
SELECT customer_id,
       CASE WHEN s.tracked_text IS NULL THEN 'inserted'
            WHEN i.tracked_text IS NULL THEN 'absent'
            WHEN s.tracked_text <> i.tracked_text THEN 'expired'
            ELSE 'unchanged' END AS action,
       sha256(coalesce(s.tracked_text, i.tracked_text)) AS row_hash,
       if(action = 'expired', 'N', 'Y') AS is_active,
       coalesce(s.extract_date, i.extract_date) AS eff_start_date,
       if(action = 'expired', i.extract_date, NULL) AS eff_end_date
FROM stored s FULL JOIN incoming i USING (customer_id)
