-- The catalog columns that the product summaries show.
SELECT product_id, title AS product_title, category, brand, price, sku, rating,
    stock AS current_stock
FROM raw_products
