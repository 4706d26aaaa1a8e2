-- The product records of the pulls that load.
SELECT * FROM fit_products
WHERE fetch_id IN (SELECT fetch_id FROM walked_pages WHERE entity = 'products' AND loaded)
