-- Every landed record (line_number 0) and every line of a landed cart, as JSON.
WITH whole AS (
    SELECT entity, fetch_id, pull_id, page_skip, fetched_at,
        (generate_subscripts(records, 1) - 1)::INT AS pos, unnest(records) AS value
    FROM landed_documents
), with_items AS (
    SELECT *, json_extract(value, '$.products[*]') AS items FROM whole WHERE entity = 'carts'
)
SELECT *, 0 AS line_number, 'raw_' || replace(entity, 'snapshots', 'users') AS target_table
FROM whole
UNION ALL
SELECT entity, fetch_id, pull_id, page_skip, fetched_at, pos, unnest(items),
    generate_subscripts(items, 1)::INT, 'raw_cart_items'
FROM with_items
