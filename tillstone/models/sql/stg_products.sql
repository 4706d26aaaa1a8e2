SELECT * RENAME (title AS product_title) FROM raw_products
