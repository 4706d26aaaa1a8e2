SELECT * FROM raw_carts
