SELECT * EXCLUDE (fetch_id, pull_id, page_skip, pos, raw_json) REPLACE (
    first_value(ingested_at) OVER (
        PARTITION BY product_id ORDER BY fetch_id IS NOT NULL, ingested_at) AS ingested_at)
FROM (SELECT * FROM raw_products UNION ALL BY NAME SELECT * FROM fit_products)
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY fetch_id DESC NULLS LAST, pos DESC) = 1
