WITH results (model_name, column_name, check_name, failures) AS (
    SELECT 'stg_products', 'product_id', 'not_null', count(*)
        FROM stg_products WHERE product_id IS NULL
    UNION ALL SELECT 'stg_products', 'product_id', 'unique', count(product_id)
        FROM (SELECT product_id FROM stg_products GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'stg_users', 'user_id', 'not_null', count(*)
        FROM stg_users WHERE user_id IS NULL
    UNION ALL SELECT 'stg_users', 'user_id', 'unique', count(user_id)
        FROM (SELECT user_id FROM stg_users GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'stg_users', 'email', 'not_null', count(*) FROM stg_users WHERE email IS NULL
    UNION ALL SELECT 'stg_carts', 'cart_id', 'not_null', count(*)
        FROM stg_carts WHERE cart_id IS NULL
    UNION ALL SELECT 'stg_carts', 'cart_id', 'unique', count(cart_id)
        FROM (SELECT cart_id FROM stg_carts GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'stg_carts', 'user_id', 'not_null', count(*)
        FROM stg_carts WHERE user_id IS NULL
    UNION ALL SELECT 'stg_carts', 'user_id', 'relationships', count(user_id)
        FROM stg_carts ANTI JOIN stg_users USING (user_id)
    UNION ALL SELECT 'stg_cart_items', 'cart_id', 'relationships', count(cart_id)
        FROM stg_cart_items ANTI JOIN stg_carts USING (cart_id)
    UNION ALL SELECT 'stg_cart_items', 'product_id', 'relationships', count(product_id)
        FROM stg_cart_items ANTI JOIN stg_products USING (product_id)
    UNION ALL SELECT 'int_cart_items_enriched', 'cart_id', 'not_null', count(*)
        FROM int_cart_items_enriched WHERE cart_id IS NULL
    UNION ALL SELECT 'int_cart_items_enriched', 'cart_id', 'relationships', count(cart_id)
        FROM int_cart_items_enriched ANTI JOIN stg_carts USING (cart_id)
    UNION ALL SELECT 'int_cart_items_enriched', 'line_number', 'not_null', count(*)
        FROM int_cart_items_enriched WHERE line_number IS NULL
    UNION ALL SELECT 'int_cart_items_enriched', 'product_id', 'not_null', count(*)
        FROM int_cart_items_enriched WHERE product_id IS NULL
    UNION ALL SELECT 'int_cart_items_enriched', 'product_id', 'relationships', count(product_id)
        FROM int_cart_items_enriched ANTI JOIN stg_products USING (product_id)
    UNION ALL SELECT 'int_cart_items_enriched', 'user_id', 'relationships', count(user_id)
        FROM int_cart_items_enriched ANTI JOIN stg_users USING (user_id)
    UNION ALL SELECT 'int_product_sales_summary', 'product_id', 'not_null', count(*)
        FROM int_product_sales_summary WHERE product_id IS NULL
    UNION ALL SELECT 'int_product_sales_summary', 'product_id', 'unique', count(product_id)
        FROM (SELECT product_id FROM int_product_sales_summary GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'int_product_sales_summary', 'product_id', 'relationships', count(product_id)
        FROM int_product_sales_summary ANTI JOIN stg_products USING (product_id)
    UNION ALL SELECT 'int_user_cart_summary', 'user_id', 'not_null', count(*)
        FROM int_user_cart_summary WHERE user_id IS NULL
    UNION ALL SELECT 'int_user_cart_summary', 'user_id', 'unique', count(user_id)
        FROM (SELECT user_id FROM int_user_cart_summary GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'int_user_cart_summary', 'user_id', 'relationships', count(user_id)
        FROM int_user_cart_summary ANTI JOIN stg_users USING (user_id)
    UNION ALL SELECT 'fct_sales', 'cart_id', 'not_null', count(*)
        FROM fct_sales WHERE cart_id IS NULL
    UNION ALL SELECT 'fct_sales', 'line_number', 'not_null', count(*)
        FROM fct_sales WHERE line_number IS NULL
    UNION ALL SELECT 'fct_sales', 'product_id', 'not_null', count(*)
        FROM fct_sales WHERE product_id IS NULL
    UNION ALL SELECT 'fct_sales', 'user_id', 'not_null', count(*)
        FROM fct_sales WHERE user_id IS NULL
    UNION ALL SELECT 'dim_products', 'product_id', 'not_null', count(*)
        FROM dim_products WHERE product_id IS NULL
    UNION ALL SELECT 'dim_products', 'product_id', 'unique', count(product_id)
        FROM (SELECT product_id FROM dim_products GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'dim_users', 'user_id', 'not_null', count(*)
        FROM dim_users WHERE user_id IS NULL
    UNION ALL SELECT 'dim_users', 'user_id', 'unique', count(user_id)
        FROM (SELECT user_id FROM dim_users GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'dim_users', 'email', 'not_null', count(*) FROM dim_users WHERE email IS NULL
    UNION ALL SELECT 'mart_product_performance', 'product_id', 'not_null', count(*)
        FROM mart_product_performance WHERE product_id IS NULL
    UNION ALL SELECT 'mart_product_performance', 'product_id', 'unique', count(product_id)
        FROM (SELECT product_id FROM mart_product_performance GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'mart_customer_performance', 'user_id', 'not_null', count(*)
        FROM mart_customer_performance WHERE user_id IS NULL
    UNION ALL SELECT 'mart_customer_performance', 'user_id', 'unique', count(user_id)
        FROM (SELECT user_id FROM mart_customer_performance GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'mart_inventory_risk', 'product_id', 'not_null', count(*)
        FROM mart_inventory_risk WHERE product_id IS NULL
    UNION ALL SELECT 'mart_inventory_risk', 'product_id', 'unique', count(product_id)
        FROM (SELECT product_id FROM mart_inventory_risk GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'mart_inventory_risk', 'inventory_risk_level', 'not_null', count(*)
        FROM mart_inventory_risk WHERE inventory_risk_level IS NULL
)
SELECT CASE left(model_name, 3)
        WHEN 'stg' THEN 'staging' WHEN 'int' THEN 'intermediate' ELSE 'marts'
    END AS layer,
    *, if(failures = 0, 'pass', 'fail') AS status
FROM results
