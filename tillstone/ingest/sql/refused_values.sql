-- Every landed value that its column cannot take.
WITH rules (target_table, column_name, path, kind, size) AS (VALUES
    ('raw_products', 'product_id', '$.id', 'key', NULL),
    ('raw_products', 'title', '$.title', 'text', 255),
    ('raw_products', 'category', '$.category', 'text', 255),
    ('raw_products', 'price', '$.price', 'decimal', 10),
    ('raw_products', 'discount_percentage', '$.discountPercentage', 'decimal', 5),
    ('raw_products', 'rating', '$.rating', 'decimal', 3),
    ('raw_products', 'stock', '$.stock', 'int', NULL),
    ('raw_products', 'brand', '$.brand', 'text', 255),
    ('raw_products', 'sku', '$.sku', 'text', 255),
    ('raw_products', 'weight', '$.weight', 'int', NULL),
    ('raw_carts', 'cart_id', '$.id', 'key', NULL),
    ('raw_carts', 'user_id', '$.userId', 'bigint', NULL),
    ('raw_carts', 'total', '$.total', 'decimal', 12),
    ('raw_carts', 'discounted_total', '$.discountedTotal', 'decimal', 12),
    ('raw_carts', 'total_products', '$.totalProducts', 'int', NULL),
    ('raw_carts', 'total_quantity', '$.totalQuantity', 'int', NULL),
    ('raw_cart_items', 'product_id', '$.id', 'key', NULL),
    ('raw_cart_items', 'price', '$.price', 'decimal', 12),
    ('raw_cart_items', 'quantity', '$.quantity', 'int', NULL),
    ('raw_cart_items', 'total', '$.total', 'decimal', 12),
    ('raw_cart_items', 'discount_percentage', '$.discountPercentage', 'decimal', 5),
    ('raw_cart_items', 'discounted_total', '$.discountedTotal', 'decimal', 12),
    ('raw_users', 'user_id', '$.id', 'key', NULL),
    ('raw_users', 'first_name', '$.firstName', 'text', 255),
    ('raw_users', 'last_name', '$.lastName', 'text', 255),
    ('raw_users', 'maiden_name', '$.maidenName', 'text', 255),
    ('raw_users', 'age', '$.age', 'int', NULL),
    ('raw_users', 'gender', '$.gender', 'text', 50),
    ('raw_users', 'username', '$.username', 'text', 255),
    ('raw_users', 'birth_date', '$.birthDate', 'date', NULL),
    ('raw_users', 'address_city', '$.address.city', 'text', 255),
    ('raw_users', 'address_state', '$.address.state', 'text', 255),
    ('raw_users', 'address_country', '$.address.country', 'text', 255)
), tested AS (
    SELECT *, json_extract_string(value, path) AS content
    FROM landed_values JOIN rules USING (target_table)
)
SELECT entity, target_table, fetch_id, pos, line_number, column_name,
    CASE
        WHEN content IS NULL THEN if(kind = 'key', 'null_key', NULL)
        WHEN kind = 'text' THEN if(length(content) > size, 'too_long', NULL)
        WHEN kind = 'date' THEN if(
            regexp_full_match(content, '\d{4}-\d{1,2}-\d{1,2}')
                AND try_cast(content AS DATE) >= DATE '0001-01-01',
            NULL, 'bad_date')
        WHEN NOT regexp_full_match(trim(content), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN 'not_a_number'
        WHEN kind = 'decimal'
            THEN if(abs(try_cast(content AS DECIMAL(30, 2))) < 10 ** (size - 2), NULL, 'overflow')
        WHEN kind = 'int'
            THEN if(try_cast(try_cast(content AS DECIMAL(20, 0)) AS INT) IS NULL, 'overflow', NULL)
        WHEN try_cast(try_cast(content AS DECIMAL(20, 0)) AS BIGINT) IS NULL THEN 'overflow'
    END AS reason
FROM tested
WHERE reason IS NOT NULL
