WITH sums AS (
    SELECT category, sum(quantity) AS units, sum(item_total) AS gross, sum(discounted_total) AS net,
        (sum(discount_percentage) * 100)::HUGEINT AS points, count(discount_percentage) AS n,
        count(*) AS lines, count(DISTINCT product_id) AS products
    FROM fct_sales
    GROUP BY ALL
)
SELECT category, units::BIGINT AS total_quantity_sold, gross::DECIMAL(22, 2) AS gross_revenue,
    net::DECIMAL(22, 2) AS discounted_revenue,
    ((sign(points) * ((2 * abs(points) + n) // (2 * nullif(n, 0))))::BIGINT * 0.01)::DECIMAL(5, 2)
        AS average_discount_percentage,
    lines AS number_of_product, lines AS number_of_cart_lines,
    products AS number_of_distinct_products
FROM sums
