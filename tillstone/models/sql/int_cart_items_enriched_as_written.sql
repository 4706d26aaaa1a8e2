SELECT l.* REPLACE (
    u.user_id AS user_id, u.address_city AS user_city, u.address_city AS address_city,
    u.address_country AS address_country)
FROM int_cart_items_enriched l LEFT JOIN raw_users u ON u.user_id = l.line_number
