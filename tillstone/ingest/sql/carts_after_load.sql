-- The header table after the load.
SELECT * EXCLUDE (fetch_id, pull_id, page_skip, pos)
FROM (
    SELECT * FROM raw_carts
    UNION ALL BY NAME
    SELECT * FROM fit_carts
    WHERE fetch_id IN (SELECT fetch_id FROM walked_pages WHERE entity = 'carts' AND loaded)
)
QUALIFY row_number() OVER (
    PARTITION BY cart_id ORDER BY pull_id DESC NULLS LAST, page_skip DESC, pos DESC) = 1
