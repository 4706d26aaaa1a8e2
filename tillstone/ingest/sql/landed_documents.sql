-- Every page and user snapshot once, with its stated count and its array of records.
WITH delivered AS (
    SELECT 'products' AS entity, * FROM product_pages
    UNION SELECT 'carts', * FROM cart_pages
    UNION SELECT 'users', * FROM user_pages
    UNION SELECT 'snapshots', snapshot_id, snapshot_id, 0, landed_at, 200, body FROM user_snapshots
), parsed AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body END::JSON AS document
    FROM delivered
)
SELECT entity, fetch_id, pull_id, page_skip, fetched_at,
    coalesce(json_type(document) = 'OBJECT', false) AS readable,
    try_cast(try_cast(
        json_extract_string(document, if(entity = 'snapshots', '$.total_users', '$.total'))
        AS DECIMAL(20, 0)) AS BIGINT) AS total,
    coalesce(CASE entity
        WHEN 'products' THEN json_extract(document, '$.products[*]')
        WHEN 'carts' THEN json_extract(document, '$.carts[*]')
        ELSE json_extract(document, '$.users[*]')
    END, []) AS records
FROM parsed
