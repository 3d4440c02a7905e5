SELECT source_table, business_id,
       CASE WHEN business_id IS NULL THEN 'null_key' WHEN count(DISTINCT cells) > 1 THEN 'conflict' ELSE 'repeat' END
           AS problem,
       count(*) AS record_count, count(DISTINCT cells) AS variant_count, min(record_id) AS first_record_id
FROM valid_records
GROUP BY source_table, business_id
HAVING business_id IS NULL OR count(*) > 1
