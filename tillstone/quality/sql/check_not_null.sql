SELECT unnest(['stg_users', 'dim_users']) AS model_name, 'email' AS column_name,
    user_id AS row_id, 0 AS line_number
FROM raw_users WHERE email IS NULL
UNION ALL SELECT 'stg_carts', 'user_id', cart_id, 0 FROM raw_carts WHERE user_id IS NULL
UNION ALL SELECT 'fct_sales', 'user_id', cart_id, line_number FROM fct_sales WHERE user_id IS NULL
