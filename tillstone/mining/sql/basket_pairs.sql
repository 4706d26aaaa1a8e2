WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS carts FROM basket_members
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_carts,
        a.carts AS carts_a, b.carts AS carts_b
    FROM members a JOIN members b ON a.cart_id = b.cart_id AND a.product_id < b.product_id
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT *, pair_carts / carts_a AS confidence_ab, pair_carts / carts_b AS confidence_ba,
    pair_carts * (SELECT count(DISTINCT cart_id) FROM members) / (carts_a * carts_b) AS lift
FROM pairs
