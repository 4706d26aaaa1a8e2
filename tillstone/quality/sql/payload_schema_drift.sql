WITH payloads (entity, stored, payload) AS (
    SELECT 'products', true, try_cast(raw_json AS JSON) FROM raw_products
    UNION ALL SELECT 'carts', true, try_cast(raw_json AS JSON) FROM raw_carts
    UNION ALL SELECT 'users', true, try_cast(raw_json AS JSON) FROM raw_users
    UNION ALL
    SELECT entity, false, value FROM landed_values WHERE entity != 'snapshots' AND line_number = 0
), fields AS (
    SELECT entity, stored, unnest(json_keys(payload)) AS field_name,
        unnest(json_type(payload, '$.*')) AS kind
    FROM payloads
    WHERE json_type(payload) = 'OBJECT'
)
SELECT entity, field_name,
    CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN 'number'
        WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS json_type,
    count(*) FILTER (stored) AS stored_records,
    count(*) FILTER (NOT stored) AS landed_records,
    if(bool_and(stored), 'gone', if(bool_or(stored), 'known', 'new')) AS drift
FROM fields
GROUP BY ALL
