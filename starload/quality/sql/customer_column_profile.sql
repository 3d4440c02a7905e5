WITH cells AS (
    SELECT extract_date,
           unnest(['first_name', 'last_name', 'company', 'address', 'city', 'state', 'country', 'postal_code',
                   'phone', 'fax', 'email']) AS column_name,
           unnest([first_name, last_name, company, address, city, state, country, postal_code, phone, fax, email])
               AS cell,
           unnest([40, 20, 80, 70, 40, 40, 40, 10, 24, 24, 60]) AS declared
    FROM customer_rows
)
SELECT extract_date, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(*) FILTER (WHERE cell = '') AS empty_count, count(DISTINCT cell) AS distinct_count,
       CAST(max(length(cell)) AS INTEGER) AS max_length,
       count(*) FILTER (WHERE length(cell) > declared) AS too_long_count
FROM cells
GROUP BY ALL
