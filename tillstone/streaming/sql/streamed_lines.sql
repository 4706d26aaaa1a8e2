-- The line table once every landed page has been streamed into it.
SELECT * FROM (SELECT * FROM raw_cart_items UNION ALL BY NAME SELECT * FROM fit_lines)
QUALIFY row_number() OVER (
    PARTITION BY cart_id, line_number ORDER BY fetch_id DESC NULLS LAST, pos DESC) = 1
