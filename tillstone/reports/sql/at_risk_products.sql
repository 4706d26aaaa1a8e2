SELECT product_id, product_title, category, current_stock, total_quantity_sold, inventory_risk_level
FROM mart_inventory_risk
WHERE inventory_risk_level IN ('high_risk', 'medium_risk')
