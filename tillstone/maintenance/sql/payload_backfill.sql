WITH opened AS (
    SELECT product_id, try_cast(raw_json AS JSON) AS payload,
        coalesce(json_extract_string(payload, '$.tags[*]'), []) AS labels
    FROM raw_products
)
SELECT product_id, len(labels)::INT AS tag_count,
    coalesce(array_to_string(list_sort(list_distinct(labels)), ','), '') AS tags,
    try_cast(payload ->> '$.dimensions.width' AS DOUBLE)
        * try_cast(payload ->> '$.dimensions.height' AS DOUBLE)
        * try_cast(payload ->> '$.dimensions.depth' AS DOUBLE) AS volume,
    coalesce(json_array_length(payload, '$.reviews'), 0)::INT AS review_count,
    list_avg(try_cast(json_extract_string(payload, '$.reviews[*].rating') AS DOUBLE[]))
        AS mean_review_rating
FROM opened
