WITH old_products AS (
    SELECT * EXCLUDE (ingested_at) FROM int_product_sales_summary_as_written
), old_risks AS (
    SELECT * EXCLUDE (price, sku, rating, discounted_revenue, average_discount_percentage), rating,
        if(current_stock < total_quantity_sold, 'high_risk',
            if(current_stock < (SELECT avg(total_quantity_sold) FROM old_products),
                'medium_risk', 'low_risk')) AS inventory_risk_level
    FROM old_products
), old_customers AS (
    SELECT * EXCLUDE (ingested_at) FROM int_user_cart_summary_as_written
), sides (model_name, content, is_old, is_new) AS (
    SELECT 'fct_sales', to_json(t), 1, 0 FROM int_cart_items_enriched_as_written t
    UNION ALL SELECT 'fct_sales', to_json(t), 0, 1 FROM int_cart_items_enriched t
    UNION ALL SELECT 'dim_products', to_json(t), 1, 1 FROM dim_products t
    UNION ALL SELECT 'dim_users', to_json(t), 1, 1 FROM dim_users t
    UNION ALL SELECT 'mart_category_performance', to_json(t), 1, 1 FROM mart_category_performance t
    UNION ALL SELECT 'mart_product_performance', to_json(t), 1, 0 FROM old_products t
    UNION ALL SELECT 'mart_product_performance', to_json(t), 0, 1 FROM mart_product_performance t
    UNION ALL SELECT 'mart_customer_performance', to_json(t), 1, 0 FROM old_customers t
    UNION ALL SELECT 'mart_customer_performance', to_json(t), 0, 1 FROM mart_customer_performance t
    UNION ALL SELECT 'mart_inventory_risk', to_json(t), 1, 0 FROM old_risks t
    UNION ALL SELECT 'mart_inventory_risk', to_json(t), 0, 1 FROM mart_inventory_risk t
    UNION ALL SELECT model_name, NULL, 0, 0 FROM build_warehouse WHERE layer = 'marts'
), counted AS (
    SELECT model_name, sum(is_old) AS in_old, sum(is_new) AS in_new
    FROM sides GROUP BY model_name, content
)
SELECT model_name, sum(in_old)::BIGINT AS old_rows, sum(in_new)::BIGINT AS new_rows,
    sum(greatest(in_old - in_new, 0))::BIGINT AS only_old,
    sum(greatest(in_new - in_old, 0))::BIGINT AS only_new
FROM counted
GROUP BY model_name
