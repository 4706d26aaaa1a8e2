SELECT * EXCLUDE (price, sku, rating, discounted_revenue, average_discount_percentage), rating,
    if(current_stock < total_quantity_sold, 'high_risk', if(
        current_stock * (SELECT count(total_quantity_sold) FROM mart_product_performance)
            < (SELECT sum(total_quantity_sold) FROM mart_product_performance),
        'medium_risk', 'low_risk')) AS inventory_risk_level
FROM mart_product_performance
