WITH grid AS (
    SELECT billing_country, CAST(unnest((
               SELECT generate_series(min(invoice_day), max(invoice_day), INTERVAL 1 DAY) FROM dated_invoices
           )) AS DATE) AS full_date
    FROM (SELECT DISTINCT billing_country FROM dated_invoices)
),
series AS (
    SELECT grid.billing_country, full_date, count(invoice_id) AS invoice_count, coalesce(sum(total), 0) AS revenue
    FROM grid
    LEFT JOIN dated_invoices i
        ON i.billing_country IS NOT DISTINCT FROM grid.billing_country AND invoice_day = full_date
    GROUP BY ALL
)
SELECT *,
       sum(revenue) OVER (
           PARTITION BY billing_country ORDER BY full_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW
       ) AS revenue_7d,
       sum(revenue) OVER (PARTITION BY billing_country, year(full_date) ORDER BY full_date) AS revenue_ytd
FROM series
