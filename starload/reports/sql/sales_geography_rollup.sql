SELECT CAST(3 - grouping(billing_country) - grouping(billing_state) - grouping(billing_city) AS INTEGER) AS depth,
       billing_country, billing_state, billing_city,
       count(*) AS invoice_count, count(DISTINCT customer_id) AS customer_count, coalesce(sum(total), 0) AS revenue
FROM single_invoices
GROUP BY ROLLUP (billing_country, billing_state, billing_city)
HAVING count(*) > 0
