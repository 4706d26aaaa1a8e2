-- The rows of every raw table and model, and the sum of their amounts after discounts.
WITH sizes (table_name, row_count, net) AS (
    SELECT 'raw_products', count(*), NULL FROM raw_products
    UNION ALL SELECT 'raw_users', count(*), NULL FROM raw_users
    UNION ALL SELECT 'raw_carts', count(*), sum(discounted_total) FROM raw_carts
    UNION ALL SELECT 'raw_cart_items', count(*), sum(discounted_total) FROM raw_cart_items
    UNION ALL SELECT 'stg_products', count(*), NULL FROM stg_products
    UNION ALL SELECT 'stg_users', count(*), NULL FROM stg_users
    UNION ALL SELECT 'stg_carts', count(*), sum(discounted_total) FROM stg_carts
    UNION ALL SELECT 'stg_cart_items', count(*), sum(discounted_total) FROM stg_cart_items
    UNION ALL SELECT 'int_cart_items_enriched', count(*), sum(discounted_total)
        FROM int_cart_items_enriched
    UNION ALL SELECT 'int_product_sales_summary', count(*), sum(discounted_revenue)
        FROM int_product_sales_summary
    UNION ALL SELECT 'int_user_cart_summary', count(*), sum(discounted_revenue)
        FROM int_user_cart_summary
    UNION ALL SELECT 'fct_sales', count(*), sum(discounted_total) FROM fct_sales
    UNION ALL SELECT 'dim_products', count(*), NULL FROM dim_products
    UNION ALL SELECT 'dim_users', count(*), NULL FROM dim_users
    UNION ALL SELECT 'mart_category_performance', count(*), sum(discounted_revenue)
        FROM mart_category_performance
    UNION ALL SELECT 'mart_product_performance', count(*), sum(discounted_revenue)
        FROM mart_product_performance
    UNION ALL SELECT 'mart_customer_performance', count(*), sum(discounted_revenue)
        FROM mart_customer_performance
    UNION ALL SELECT 'mart_inventory_risk', count(*), NULL FROM mart_inventory_risk
)
SELECT CASE left(table_name, 3)
        WHEN 'raw' THEN 'raw' WHEN 'stg' THEN 'staging' WHEN 'int' THEN 'intermediate' ELSE 'marts'
    END AS layer,
    table_name, row_count, net::DECIMAL(22, 2) AS discounted_sum
FROM sizes
