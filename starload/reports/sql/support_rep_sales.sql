WITH totals AS (
    SELECT year_num, support_rep_id AS employee_id, count(*) AS invoice_count,
           count(DISTINCT customer_id) AS customer_count, coalesce(sum(total), 0) AS revenue
    FROM invoices_with_customer_then
    GROUP BY ALL
)
SELECT *, CASE WHEN employee_id IS NOT NULL THEN (
           SELECT CAST(1 + count(better.employee_id) AS INTEGER) FROM totals better
           WHERE better.year_num = own.year_num AND better.revenue > own.revenue
       ) END AS revenue_rank
FROM totals own
