SELECT (SELECT count(*) FROM raw_carts) AS number_of_carts,
    (SELECT count(*) FROM raw_cart_items) AS number_of_cart_lines,
    (SELECT count(*) FROM raw_carts ANTI JOIN raw_cart_items USING (cart_id))
        AS carts_without_lines,
    (SELECT count(*) FROM raw_cart_items ANTI JOIN raw_carts USING (cart_id)) AS lines_without_cart
