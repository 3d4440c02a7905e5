SELECT record_id, source_table, verdict, bad_column FROM judged_records
