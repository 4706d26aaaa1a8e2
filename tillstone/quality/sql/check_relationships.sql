SELECT 'stg_carts' AS model_name, 'user_id' AS column_name, cart_id, 0 AS line_number,
    user_id AS missing_id
FROM raw_carts ANTI JOIN raw_users USING (user_id) WHERE user_id IS NOT NULL
UNION ALL
SELECT 'stg_cart_items', 'cart_id', cart_id, line_number, cart_id
FROM raw_cart_items ANTI JOIN raw_carts USING (cart_id)
UNION ALL
SELECT 'stg_cart_items', 'product_id', cart_id, line_number, product_id
FROM raw_cart_items ANTI JOIN raw_products USING (product_id)
