SELECT customer_id, extract_date, sha256(tracked_text) AS row_hash FROM customer_rows
