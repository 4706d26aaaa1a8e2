SELECT category, count(*) AS number_of_cart_lines, sum(quantity)::BIGINT AS total_quantity_sold,
    sum(total)::DECIMAL(22, 2) AS gross_revenue,
    sum(discounted_total)::DECIMAL(22, 2) AS discounted_revenue
FROM streamed_lines LEFT JOIN raw_products USING (product_id)
GROUP BY category
