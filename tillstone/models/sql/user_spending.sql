-- Carts per user, and per user and cart size. The mean is rounded in whole cents.
WITH sums AS (
    SELECT u.user_id, grouping(c.total_quantity) = 0 AS by_size, count(cart_id) AS n,
        if(grouping(c.total_quantity) = 0, c.total_quantity, sum(c.total_quantity)) AS units,
        sum(total) AS gross, sum(discounted_total) AS net,
        (sum(discounted_total) * 100)::HUGEINT AS cents
    FROM raw_users u LEFT JOIN raw_carts c USING (user_id)
    GROUP BY u.user_id, ROLLUP (c.total_quantity)
)
SELECT by_size, user_id, full_name, email, address_city, address_country, n AS number_of_carts,
    units::BIGINT AS total_quantity, gross::DECIMAL(22, 2) AS gross_revenue,
    net::DECIMAL(22, 2) AS discounted_revenue,
    ((sign(cents) * ((2 * abs(cents) + n) // (2 * nullif(n, 0))))::BIGINT * 0.01)::DECIMAL(12, 2)
        AS average_cart_value,
    ingested_at
FROM sums JOIN stg_users USING (user_id)
