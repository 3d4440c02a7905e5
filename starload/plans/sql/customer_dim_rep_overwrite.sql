WITH covered AS (
    SELECT v.customer_id, v.eff_start_date, v.eff_end_date, list(r.support_rep_id ORDER BY r.extract_date) AS reps
    FROM customer_rows r
    ASOF JOIN customer_versions v ON r.customer_id = v.customer_id AND r.extract_date >= v.eff_start_date
    GROUP BY ALL
)
SELECT customer_id, eff_start_date, eff_end_date, reps[1] AS first_employee_id, reps[-1] AS employee_id,
       len([n FOR n IN range(1, len(reps)) IF reps[n] IS DISTINCT FROM reps[n + 1]]) AS overwrite_count
FROM covered
