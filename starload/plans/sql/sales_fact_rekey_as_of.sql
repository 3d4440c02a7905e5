SELECT invoice_line_id,
       s.customer_id, coalesce(c.eff_start_date, customer_span.earliest) AS customer_start,
       s.artist_id, coalesce(a.eff_start_date, artist_span.earliest) AS artist_start,
       customer_start <> customer_span.latest OR artist_start <> artist_span.latest AS rekeyed
FROM sales s
JOIN (
    SELECT customer_id, min(eff_start_date) AS earliest, max(eff_start_date) AS latest
    FROM customer_versions GROUP BY ALL
) customer_span USING (customer_id)
JOIN (
    SELECT artist_id, min(eff_start_date) AS earliest, max(eff_start_date) AS latest
    FROM artist_versions GROUP BY ALL
) artist_span USING (artist_id)
ASOF LEFT JOIN customer_versions c ON s.customer_id = c.customer_id AND invoice_day >= c.eff_start_date
ASOF LEFT JOIN artist_versions a ON s.artist_id = a.artist_id AND invoice_day >= a.eff_start_date
