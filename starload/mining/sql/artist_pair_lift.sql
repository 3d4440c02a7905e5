WITH counted AS (SELECT *, count(*) OVER (PARTITION BY artist_id) AS baskets FROM artist_baskets),
pairs AS (
    SELECT a.artist_id AS artist_a, b.artist_id AS artist_b, count(*) AS baskets_both,
           a.baskets AS baskets_a, b.baskets AS baskets_b
    FROM counted a JOIN counted b ON a.invoice_id = b.invoice_id AND a.artist_id < b.artist_id
    GROUP BY ALL
)
SELECT *, baskets_both / baskets_a AS confidence,
       baskets_both * (SELECT count(DISTINCT invoice_id) FROM artist_baskets) / (baskets_a * baskets_b) AS lift
FROM pairs
WHERE baskets_both >= 5
