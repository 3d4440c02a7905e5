SELECT * FROM customer_extracts
