WITH RECURSIVE found (cart_id, ids) AS (
    SELECT cart_id, [product_id] FROM basket_members
    UNION ALL
    SELECT cart_id, list_append(ids, product_id)
    FROM found JOIN basket_members USING (cart_id)
    WHERE product_id > ids[-1] AND len(ids) < 4
    QUALIFY count(*) OVER (PARTITION BY ids, product_id) >= 5
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size, count(*) AS carts
FROM found
WHERE len(ids) > 1
GROUP BY ids
