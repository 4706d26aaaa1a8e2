WITH headers AS (SELECT cart_id, try_cast(raw_json AS JSON) AS payload FROM raw_carts)
SELECT cart_id, line_number, product_id, quantity, discounted_total,
    coalesce(json_array_length(payload, '$.products'), 0)::INT AS current_lines
FROM raw_cart_items JOIN headers USING (cart_id)
WHERE json_type(payload) = 'OBJECT' AND line_number > current_lines
