-- reads raw_products as products_after_load
-- reads raw_users as users_after_refresh
-- reads raw_carts as carts_after_load
-- reads raw_cart_items as upsert_cart_lines
SELECT s.*, count(*) FILTER (status = 'fail') AS failed_checks,
    coalesce(sum(failures), 0)::BIGINT AS failures
FROM layer_sizes s LEFT JOIN quality_suite ON model_name = table_name
GROUP BY ALL
