-- The lines of fit landed carts as rows of the line table.
SELECT fetch_id, c.pull_id, c.page_skip, pos, c.cart_id, line_number, id AS product_id,
    value ->> '$.title' AS title,
    try_cast(value ->> '$.price' AS DECIMAL(12, 2)) AS price,
    try_cast(value ->> '$.quantity' AS DECIMAL(20, 0))::INT AS quantity,
    try_cast(value ->> '$.total' AS DECIMAL(12, 2)) AS total,
    try_cast(value ->> '$.discountPercentage' AS DECIMAL(5, 2)) AS discount_percentage,
    try_cast(value ->> '$.discountedTotal' AS DECIMAL(12, 2)) AS discounted_total,
    value ->> '$.thumbnail' AS thumbnail,
    c.ingested_at
FROM judged_values JOIN fit_carts c USING (fetch_id, pos)
WHERE target_table = 'raw_cart_items'
