SELECT file_name, source_table, count(*) AS records_read,
       count(*) FILTER (WHERE verdict = 'valid') AS records_staged,
       count(*) FILTER (WHERE verdict <> 'valid') AS records_quarantined,
       min(record_id) FILTER (WHERE verdict <> 'valid') AS first_bad_record_id
FROM judged_records
GROUP BY ALL
