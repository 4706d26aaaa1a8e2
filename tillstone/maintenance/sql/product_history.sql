WITH starts AS (
    SELECT *, row_number() OVER history AS step
    FROM (
        SELECT * REPLACE (NULL::TIMESTAMPTZ AS ingested_at) FROM raw_products
        UNION ALL BY NAME SELECT * FROM fit_products
    )
    WINDOW history AS (PARTITION BY product_id ORDER BY ingested_at NULLS FIRST, fetch_id, pos)
    QUALIFY step = 1
        OR price IS DISTINCT FROM lag(price) OVER history
        OR discount_percentage IS DISTINCT FROM lag(discount_percentage) OVER history
        OR category IS DISTINCT FROM lag(category) OVER history
)
SELECT product_id, row_number() OVER versions::INT AS version, price, discount_percentage, category,
    ingested_at AS valid_from, lead(ingested_at) OVER versions AS valid_to,
    lead(step) OVER versions IS NULL AS is_current
FROM starts
WINDOW versions AS (PARTITION BY product_id ORDER BY step)
