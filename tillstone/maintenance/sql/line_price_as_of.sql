WITH offers AS (
    SELECT product_id, ingested_at, last(price ORDER BY fetch_id, pos) AS price
    FROM fit_products GROUP BY ALL
)
SELECT l.fetch_id, l.pos, l.line_number, l.cart_id, l.product_id, l.price AS line_price,
    if(o.product_id IS NULL, p.price, o.price) AS catalog_price,
    CASE WHEN o.product_id IS NOT NULL THEN 'page'
        WHEN p.product_id IS NOT NULL THEN 'stored' ELSE 'none' END AS price_source,
    (line_price - catalog_price)::DECIMAL(13, 2) AS price_gap
FROM fit_lines l
ASOF LEFT JOIN offers o ON o.product_id = l.product_id AND o.ingested_at <= l.ingested_at
LEFT JOIN raw_products p ON p.product_id = l.product_id
