WITH members AS (
    SELECT customer_id, CAST(date_trunc('month', min(invoice_day)) AS DATE) AS cohort_month
    FROM dated_invoices GROUP BY customer_id HAVING customer_id IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY ALL)
SELECT cohort_month, CAST(date_diff('month', cohort_month, invoice_day) AS INTEGER) AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / cohort_size AS retention,
       coalesce(sum(total), 0) AS revenue
FROM dated_invoices JOIN members USING (customer_id) JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
