WITH headers AS (
    SELECT * EXCLUDE (fetch_id, pull_id, page_skip, pos, raw_json)
    FROM (SELECT * FROM raw_carts UNION ALL BY NAME SELECT * FROM fit_carts)
    QUALIFY row_number() OVER (PARTITION BY cart_id ORDER BY fetch_id DESC NULLS LAST, pos DESC) = 1
)
SELECT h.*, count(l.line_number) AS stored_lines,
    sum(l.discounted_total)::DECIMAL(22, 2) AS line_discounted_total
FROM headers h LEFT JOIN streamed_lines l USING (cart_id)
GROUP BY ALL
