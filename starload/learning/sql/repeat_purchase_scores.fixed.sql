SELECT customer_id, count(*) FILTER (WHERE invoice_day < DATE '2024-07-01') AS past_invoices,
       bool_or(invoice_day BETWEEN DATE '2024-07-01' AND DATE '2024-12-31') AS bought_again
FROM dated_invoices
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING past_invoices > 0
