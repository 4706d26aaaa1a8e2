-- Fit landed product records as rows of the product table.
SELECT fetch_id, pull_id, page_skip, pos, id AS product_id,
    value ->> '$.title' AS title,
    value ->> '$.description' AS description,
    value ->> '$.category' AS category,
    try_cast(value ->> '$.price' AS DECIMAL(10, 2)) AS price,
    try_cast(value ->> '$.discountPercentage' AS DECIMAL(5, 2)) AS discount_percentage,
    try_cast(value ->> '$.rating' AS DECIMAL(3, 2)) AS rating,
    try_cast(value ->> '$.stock' AS DECIMAL(20, 0))::INT AS stock,
    value ->> '$.brand' AS brand,
    value ->> '$.sku' AS sku,
    try_cast(value ->> '$.weight' AS DECIMAL(20, 0))::INT AS weight,
    value::TEXT AS raw_json,
    fetched_at AS ingested_at
FROM judged_values
WHERE fit AND target_table = 'raw_products'
