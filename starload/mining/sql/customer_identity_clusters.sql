WITH RECURSIVE contacts AS (
    SELECT DISTINCT customer_id, unnest([
        'mail ' || nullif(translate(regexp_replace(email, '^ +| +$', '', 'g'),
                                    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''),
        'phone ' || nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '')
    ]) AS contact
    FROM customer_extracts
),
reachable AS (
    SELECT customer_id, customer_id AS other FROM latest_customers
    UNION
    SELECT reachable.customer_id, there.customer_id
    FROM reachable
    JOIN contacts here ON here.customer_id = reachable.other
    JOIN contacts there ON there.contact = here.contact
)
SELECT customer_id, min(other) AS master_id, count(*) AS cluster_size FROM reachable GROUP BY customer_id
