WITH rightful AS (
    SELECT user_id, count(*) AS n, count(*) FILTER (user_id = line_number) AS agreeing,
        sum(discounted_total) AS net
    FROM fct_sales WHERE user_id IS NOT NULL GROUP BY ALL
), legacy AS (
    SELECT user_id, count(*) AS n, sum(discounted_total) AS net
    FROM int_cart_items_enriched_as_written WHERE user_id IS NOT NULL GROUP BY ALL
)
SELECT user_id, coalesce(rightful.n, 0) AS true_lines, coalesce(legacy.n, 0) AS legacy_lines,
    coalesce(agreeing, 0) AS agreeing_lines,
    coalesce(rightful.net, 0)::DECIMAL(22, 2) AS true_revenue,
    coalesce(legacy.net, 0)::DECIMAL(22, 2) AS legacy_revenue,
    (legacy_revenue - true_revenue)::DECIMAL(22, 2) AS revenue_gap
FROM rightful FULL JOIN legacy USING (user_id)
