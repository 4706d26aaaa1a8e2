-- Sales per product, and per product and load date. The mean is rounded in whole hundredths.
WITH sums AS (
    SELECT product_id, grouping(load_date) = 0 AS by_date,
        sum(quantity)::BIGINT AS total_quantity_sold,
        sum(total)::DECIMAL(22, 2) AS gross_revenue,
        sum(discounted_total)::DECIMAL(22, 2) AS discounted_revenue,
        (sum(discount_percentage) * 100)::HUGEINT AS points,
        count(discount_percentage) AS n,
        max(load_date) AS ingested_at
    FROM (SELECT *, timezone('UTC', ingested_at)::DATE AS load_date FROM raw_cart_items)
    GROUP BY product_id, ROLLUP (load_date)
)
SELECT * EXCLUDE (points, n, ingested_at),
    ((sign(points) * ((2 * abs(points) + n) // (2 * nullif(n, 0))))::BIGINT * 0.01)::DECIMAL(5, 2)
        AS average_discount_percentage,
    ingested_at
FROM sums
