SELECT * EXCLUDE (raw_json) FROM products_after_load
