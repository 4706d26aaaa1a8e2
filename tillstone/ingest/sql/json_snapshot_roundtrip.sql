SELECT * FROM explode_cart_items
