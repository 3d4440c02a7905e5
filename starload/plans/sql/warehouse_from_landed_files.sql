WITH sound AS (
    SELECT source_table, business_id, any_value(cells) AS cells
    FROM valid_records
    WHERE business_id IS NOT NULL
    GROUP BY ALL
    HAVING count(DISTINCT cells) = 1
)
SELECT line.business_id AS invoice_line_id, invoice.business_id AS invoice_id,
       TRY_CAST(invoice.cells[3][:10] AS DATE) AS full_date,
       buyer.business_id AS customer_id, buyer.cells[2] || ' ' || buyer.cells[3] AS customer_name,
       buyer.cells[8] AS country, artist.business_id AS artist_id, artist.cells[2] AS artist_name,
       TRY_CAST(invoice.cells[9] AS DECIMAL(10, 2)) AS total_sale_amt
FROM sound line
JOIN sound invoice ON invoice.source_table = 'invoice' AND invoice.cells[1] = line.cells[2]
JOIN sound buyer ON buyer.source_table = 'customer' AND buyer.cells[1] = invoice.cells[2]
JOIN sound album ON album.source_table = 'album' AND album.cells[1] = line.cells[3]
JOIN sound artist ON artist.source_table = 'artist' AND artist.cells[1] = album.cells[3]
WHERE line.source_table = 'invoice_line' AND invoice.cells[3] LIKE '20%'
