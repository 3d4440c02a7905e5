-- DuckDB's levenshtein counts bytes, so one edit is spelled out here in code points.
WITH named AS (
    SELECT customer_id, country, city,
           translate(first_name || ' ' || last_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS name,
           [substr(name, 1, n) || substr(name, n + 2) FOR n IN range(length(name))] AS shortened
    FROM latest_customers
    WHERE first_name <> '' AND last_name <> '' AND city <> '' AND country <> ''
)
SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, CAST(a.name <> b.name AS INTEGER) AS distance
FROM named a JOIN named b ON a.country = b.country AND a.city = b.city AND a.customer_id < b.customer_id
WHERE CASE length(a.name) - length(b.name)
    WHEN 0 THEN list_contains([pair[1] = pair[2] FOR pair IN list_zip(a.shortened, b.shortened)], true)
    WHEN 1 THEN list_contains(a.shortened, b.name)
    WHEN -1 THEN list_contains(b.shortened, a.name)
END
