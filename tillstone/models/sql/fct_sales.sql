SELECT l.cart_id, l.line_number, buyer.user_id, l.product_id, l.title AS product_title,
    item.category, item.brand, l.price, l.quantity, l.total AS item_total, l.discount_percentage,
    l.discounted_total, buyer.address_city AS user_city, buyer.address_country AS user_country,
    l.ingested_at
FROM raw_cart_items l
LEFT JOIN raw_products item USING (product_id)
LEFT JOIN raw_carts cart USING (cart_id)
LEFT JOIN raw_users buyer ON buyer.user_id = cart.user_id
