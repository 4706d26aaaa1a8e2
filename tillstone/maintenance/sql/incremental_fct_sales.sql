WITH changed AS (
    SELECT l.cart_id, l.line_number, u.user_id, l.product_id, l.title AS product_title, p.category,
        p.brand, l.price, l.quantity, l.total AS item_total, l.discount_percentage,
        l.discounted_total, u.address_city AS user_city, u.address_country AS user_country,
        l.ingested_at
    FROM upsert_cart_lines l
    LEFT JOIN raw_products p USING (product_id)
    LEFT JOIN carts_after_load c USING (cart_id)
    LEFT JOIN raw_users u ON u.user_id = c.user_id
    EXCEPT
    SELECT * FROM fct_sales
)
SELECT c.*, if(f.product_id IS NULL, 'insert', 'update') AS change_type
FROM changed c LEFT JOIN fct_sales f USING (cart_id, line_number)
