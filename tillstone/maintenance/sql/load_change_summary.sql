WITH states AS (
    SELECT product_id, pull_id, page_skip, pos, struct_pack(title, description, category, price,
        discount_percentage, rating, stock, brand, sku, weight) AS state
    FROM (SELECT * FROM raw_products UNION ALL BY NAME SELECT * FROM loaded_product_records)
), compared AS (
    SELECT *, lag(state) OVER history AS earlier, row_number() OVER history > 1 AS known
    FROM states
    WINDOW history AS (PARTITION BY product_id ORDER BY pull_id NULLS FIRST, page_skip, pos)
)
SELECT pull_id, count(*) AS rows_loaded, count(*) FILTER (NOT known) AS inserted,
    count(*) FILTER (known AND state IS DISTINCT FROM earlier) AS updated,
    count(*) FILTER (known AND state IS NOT DISTINCT FROM earlier) AS unchanged,
    count(*) FILTER (known AND state.price IS DISTINCT FROM earlier.price) AS price_changes,
    count(*) FILTER (known AND state.stock IS DISTINCT FROM earlier.stock) AS stock_changes
FROM compared
WHERE pull_id IS NOT NULL
GROUP BY pull_id
