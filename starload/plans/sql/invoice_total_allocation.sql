WITH weighed AS (
    SELECT invoice_line_id, invoice_id, CAST(total * 100 AS HUGEINT) AS cents,
           CAST(coalesce(abs(line_amt), 0) * 100 AS HUGEINT) AS own_weight,
           if(max(own_weight) OVER (PARTITION BY invoice_id) = 0, 1, own_weight) AS weight
    FROM single_lines JOIN single_invoices USING (invoice_id)
),
floored AS (
    SELECT *, abs(cents) * weight // sum(weight) OVER (PARTITION BY invoice_id) AS whole,
           abs(cents) * weight % sum(weight) OVER (PARTITION BY invoice_id) AS lost
    FROM weighed
),
topped_up AS (
    SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY lost DESC, invoice_line_id)
                  <= abs(cents) - sum(whole) OVER (PARTITION BY invoice_id) AS gets_one_more
    FROM floored
)
SELECT invoice_line_id, invoice_id,
       CAST(CAST(sign(cents) * (whole + CAST(gets_one_more AS INTEGER)) AS BIGINT) * 0.01 AS DECIMAL(10, 2))
           AS allocated_amt
FROM topped_up
