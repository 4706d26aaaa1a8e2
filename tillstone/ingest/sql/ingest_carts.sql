SELECT c.* EXCLUDE (raw_json),
    (SELECT count(*) FROM upsert_cart_lines l WHERE l.cart_id = c.cart_id) AS stored_lines
FROM carts_after_load c
