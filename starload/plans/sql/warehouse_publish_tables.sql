WITH runs AS (
    SELECT extract_date AS load_date FROM customer_extracts UNION SELECT extract_date FROM artist_extracts
    UNION SELECT extract_date FROM invoices UNION SELECT extract_date FROM invoice_lines
),
periods AS (
    SELECT 'CUSTOMER_DIM' AS table_name, eff_start_date AS added, eff_end_date AS ended FROM customer_versions
    UNION ALL SELECT 'ARTIST_DIM', eff_start_date, eff_end_date FROM artist_versions
    UNION ALL SELECT 'SALES_FACT', known_on, NULL FROM sales
),
generated (table_name, generated_rows) AS (
    VALUES ('DATE_DIM', 36525), ('TIME_DIM', 1440), ('CUSTOMER_DIM', 0), ('ARTIST_DIM', 0), ('SALES_FACT', 0)
)
SELECT load_date, table_name, generated_rows + count(*) FILTER (added <= load_date) AS row_count,
       row_count - count(*) FILTER (ended <= load_date) AS current_rows
FROM runs CROSS JOIN generated LEFT JOIN periods USING (table_name)
GROUP BY load_date, table_name, generated_rows
