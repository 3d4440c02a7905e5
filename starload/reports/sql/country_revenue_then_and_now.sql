SELECT i.country AS country_then, c.country AS country_now, count(*) AS invoice_count,
       count(DISTINCT customer_id) AS customer_count, coalesce(sum(total), 0) AS revenue
FROM invoices_with_customer_then i JOIN latest_customers c USING (customer_id)
GROUP BY ALL
