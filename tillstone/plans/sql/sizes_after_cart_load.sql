-- reads raw_carts as carts_after_load
-- reads raw_cart_items as upsert_cart_lines
SELECT * FROM layer_sizes
