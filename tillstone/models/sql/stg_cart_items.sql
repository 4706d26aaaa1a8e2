SELECT * FROM raw_cart_items
