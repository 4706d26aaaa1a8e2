-- The product table after the load.
SELECT * EXCLUDE (fetch_id, pull_id, page_skip, pos) REPLACE (
    first_value(ingested_at) OVER (
        PARTITION BY product_id ORDER BY pull_id NULLS FIRST, page_skip, pos) AS ingested_at)
FROM (SELECT * FROM raw_products UNION ALL BY NAME SELECT * FROM loaded_product_records)
QUALIFY row_number() OVER (
    PARTITION BY product_id ORDER BY pull_id DESC NULLS LAST, page_skip DESC, pos DESC) = 1
