WITH measured AS (
    SELECT true AS is_line, [quantity::DECIMAL(22, 2), total, discounted_total] AS amounts,
        product_id IN (SELECT product_id FROM raw_products) AS known,
        cart_id IN (SELECT cart_id FROM raw_carts) AS has_header
    FROM raw_cart_items
    UNION ALL
    SELECT false, [total_quantity::DECIMAL(22, 2), total, discounted_total],
        coalesce(user_id IN (SELECT user_id FROM raw_users), false), true
    FROM raw_carts
    UNION ALL
    SELECT true, [0, 0, 0], true, true
), parts AS (
    SELECT *, unnest(['quantity', 'gross', 'discounted']) AS measure,
        coalesce(unnest(amounts), 0) AS amount
    FROM measured
)
SELECT measure,
    sum(if(is_line, amount, 0))::DECIMAL(22, 2) AS category_total,
    sum(if(is_line AND known, amount, 0))::DECIMAL(22, 2) AS product_total,
    sum(if(NOT is_line AND known, amount, 0))::DECIMAL(22, 2) AS customer_total,
    sum(if(is_line AND NOT known, amount, 0))::DECIMAL(22, 2) AS unknown_product,
    sum(if(has_header, 0, amount))::DECIMAL(22, 2) AS no_header,
    sum(if(has_header, if(is_line, -amount, amount), 0))::DECIMAL(22, 2) AS header_gap,
    sum(if(NOT is_line AND NOT known, amount, 0))::DECIMAL(22, 2) AS no_customer
FROM parts
GROUP BY measure
