SELECT * EXCLUDE (extract_date)
FROM customer_extracts
WHERE extract_date = (SELECT max(extract_date) FROM customer_extracts)
