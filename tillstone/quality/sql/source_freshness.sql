WITH times (table_name, ingested_at) AS (
    SELECT 'raw_products', ingested_at FROM raw_products
    UNION ALL SELECT 'raw_users', ingested_at FROM raw_users
    UNION ALL SELECT 'raw_carts', ingested_at FROM raw_carts
    UNION ALL SELECT 'raw_cart_items', ingested_at FROM raw_cart_items
), logged AS (
    SELECT table_name, (SELECT max(finished_at) FROM raw_api_ingestion_log) AS as_of, (
        SELECT max(finished_at) FROM raw_api_ingestion_log
        WHERE status = 'SUCCESS'
            AND target_table IN ('raw.' || table_name, 'staging.' || table_name)
    ) AS last_success_at
    FROM unnest(['raw_products', 'raw_users', 'raw_carts', 'raw_cart_items']) AS names(table_name)
)
SELECT l.table_name, as_of, max(ingested_at) AS newest_at, count(t.table_name) AS row_count,
    count(t.table_name) - count(ingested_at) AS undated_rows,
    count(*) FILTER (ingested_at < as_of - INTERVAL 744 HOUR) AS stale_rows,
    last_success_at, coalesce(last_success_at >= as_of - INTERVAL 744 HOUR, false) AS is_fresh
FROM logged l LEFT JOIN times t ON t.table_name = l.table_name
GROUP BY ALL
