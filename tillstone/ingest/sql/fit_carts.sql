-- Fit landed cart records as rows of the header table.
SELECT fetch_id, pull_id, page_skip, pos, id AS cart_id,
    try_cast(value ->> '$.userId' AS DECIMAL(20, 0))::BIGINT AS user_id,
    try_cast(value ->> '$.total' AS DECIMAL(12, 2)) AS total,
    try_cast(value ->> '$.discountedTotal' AS DECIMAL(12, 2)) AS discounted_total,
    try_cast(value ->> '$.totalProducts' AS DECIMAL(20, 0))::INT AS total_products,
    try_cast(value ->> '$.totalQuantity' AS DECIMAL(20, 0))::INT AS total_quantity,
    value::TEXT AS raw_json,
    fetched_at AS ingested_at
FROM judged_values
WHERE fit AND target_table = 'raw_carts'
