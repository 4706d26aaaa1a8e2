-- The audit rows of the three loads, without their free ids and messages.
WITH loads AS (
    SELECT entity, pull_id, min(fetched_at) AS started_at, max(fetched_at) AS finished_at
    FROM landed_documents
    GROUP BY ALL
), targets (entity, target) AS (
    VALUES ('products', 'raw_products'), ('carts', 'raw_carts'), ('carts', 'raw_cart_items')
)
SELECT pull_id AS load_id, 'shop_' || entity || '_api' AS source_name,
    'raw.' || target AS target_table,
    if(EXISTS (
        SELECT 1 FROM walked_pages w WHERE w.entity = l.entity AND w.pull_id = l.pull_id AND loaded
    ), 'SUCCESS', 'FAILED') AS status,
    (
        SELECT count(*) FROM walked_pages w JOIN landed_values v USING (entity, fetch_id)
        WHERE w.pull_id = l.pull_id AND v.target_table = target AND counted
    )::INT AS rows_loaded,
    started_at, finished_at
FROM loads l JOIN targets USING (entity)
UNION ALL
SELECT pull_id, 'shop_users_api', 'raw.raw_users', if(snapshot_id IS NULL, 'FAILED', 'SUCCESS'),
    coalesce(actual_count, 0)::INT, started_at, finished_at
FROM loads LEFT JOIN accepted_snapshots ON snapshot_id = pull_id
WHERE entity = 'snapshots'
