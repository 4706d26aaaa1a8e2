WITH held (table_name, key_columns, key_value) AS (
    SELECT 'raw_products', unnest(['product_id', 'sku']), unnest([product_id::TEXT, sku])
    FROM raw_products
    UNION ALL
    SELECT 'raw_users', unnest(['user_id', 'email']), unnest([user_id::TEXT, email]) FROM raw_users
    UNION ALL
    SELECT 'raw_cart_items', unnest(['cart_id,line_number', 'cart_id,product_id']),
        unnest([cart_id || ',' || line_number, cart_id || ',' || product_id])
    FROM raw_cart_items
)
SELECT *, count(*) AS n_records FROM held WHERE key_value IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
