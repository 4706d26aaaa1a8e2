WITH ranked AS (
    SELECT product_id, row_number() OVER best AS place, discounted_revenue,
        sum(discounted_revenue) OVER best AS running, sum(discounted_revenue) OVER () AS total
    FROM mart_product_performance
    WHERE discounted_revenue > 0
    WINDOW best AS (ORDER BY discounted_revenue DESC, product_id)
)
SELECT product_id, place, discounted_revenue, running::DOUBLE / total AS cumulative_share,
    CASE WHEN running - discounted_revenue < total * 0.80 THEN 'A'
        WHEN running - discounted_revenue < total * 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
