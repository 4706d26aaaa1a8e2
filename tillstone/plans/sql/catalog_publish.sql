SELECT stage, layer, table_name AS model_name, if(layer = 'marts', 'table', 'view') AS materialized,
    row_count, discounted_sum
FROM (
    SELECT 'refreshed' AS stage, * EXCLUDE (failed_checks, failures) FROM full_refresh
    UNION ALL SELECT 'loaded', * FROM sizes_after_cart_load WHERE layer != 'marts'
    UNION ALL SELECT 'loaded', * FROM layer_sizes WHERE layer = 'marts'
    UNION ALL SELECT 'built', * FROM layer_sizes
)
WHERE layer != 'raw'
