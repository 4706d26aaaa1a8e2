WITH compared AS (
    SELECT cart_id, c.total_products, count(l.line_number) AS line_count,
        c.total_quantity, coalesce(sum(l.quantity), 0)::BIGINT AS line_quantity,
        c.total, coalesce(sum(l.total), 0)::DECIMAL(22, 2) AS line_total,
        c.discounted_total,
        coalesce(sum(l.discounted_total), 0)::DECIMAL(22, 2) AS line_discounted_total,
        CASE WHEN count(c.raw_json) = 0 THEN 'no_header'
            WHEN count(l.line_number) = 0 THEN 'no_lines' ELSE 'mismatch' END AS issue
    FROM raw_carts c FULL JOIN raw_cart_items l USING (cart_id)
    GROUP BY ALL
)
SELECT * FROM compared
WHERE (total_products = line_count AND total_quantity = line_quantity AND total = line_total
    AND discounted_total = line_discounted_total) IS NOT TRUE
