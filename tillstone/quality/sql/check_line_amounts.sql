SELECT cart_id, line_number,
    (price::DECIMAL(22, 2) * quantity)::DECIMAL(22, 2) AS expected_total,
    round(total::DECIMAL(22, 2) * (100.00 - discount_percentage) * 0.01, 2)::DECIMAL(22, 2)
        AS expected_discounted_total,
    (total - expected_total)::DECIMAL(22, 2) AS total_gap,
    (discounted_total - expected_discounted_total)::DECIMAL(22, 2) AS discounted_gap
FROM raw_cart_items
WHERE total_gap != 0 OR discounted_gap != 0
