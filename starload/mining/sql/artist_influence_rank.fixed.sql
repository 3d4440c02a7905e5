SELECT a.artist_id, count(DISTINCT b.artist_id) AS neighbour_count
FROM artist_baskets a JOIN artist_baskets b ON a.invoice_id = b.invoice_id AND a.artist_id <> b.artist_id
GROUP BY a.artist_id
