-- Each cart's distinct products.
SELECT DISTINCT cart_id, product_id FROM raw_cart_items
