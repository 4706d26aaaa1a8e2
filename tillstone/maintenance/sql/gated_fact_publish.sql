WITH judged AS (
    SELECT *, CASE
        WHEN cart_id NOT IN (SELECT cart_id FROM raw_carts) THEN 'no_cart'
        WHEN user_id IS NULL THEN 'no_customer'
        WHEN product_id NOT IN (SELECT product_id FROM raw_products) THEN 'no_product'
        ELSE 'published'
    END AS outcome
    FROM dated_sales
)
SELECT load_month, outcome, count(*) AS lines, count(DISTINCT cart_id) AS carts,
    sum(discounted_total)::DECIMAL(22, 2) AS discounted_revenue
FROM judged
GROUP BY ALL
