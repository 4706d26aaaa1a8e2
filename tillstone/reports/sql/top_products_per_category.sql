SELECT product_id, category,
    row_number() OVER (peers ORDER BY discounted_revenue DESC, product_id)::INT AS place,
    product_title, discounted_revenue,
    discounted_revenue::DOUBLE / nullif(sum(discounted_revenue) OVER peers, 0) AS revenue_share
FROM mart_product_performance
WHERE discounted_revenue IS NOT NULL
WINDOW peers AS (PARTITION BY category)
QUALIFY place <= 3
