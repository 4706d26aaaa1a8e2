WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS buyers
    FROM (
        SELECT DISTINCT product_id, user_id FROM raw_cart_items JOIN raw_carts USING (cart_id)
        WHERE user_id IS NOT NULL
    )
    QUALIFY buyers >= 5
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, a.buyers AS buyers_a,
        b.buyers AS buyers_b, count(*) AS shared_buyers
    FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.product_id < b.product_id
    GROUP BY ALL
)
SELECT *, shared_buyers / (buyers_a + buyers_b - shared_buyers) AS similarity
FROM pairs
WHERE 5 * shared_buyers >= 2 * (buyers_a + buyers_b - shared_buyers)
