WITH dated AS (
    SELECT *, date_trunc('month', timezone('UTC', ingested_at))::DATE AS load_month,
        ingested_at = min(ingested_at) OVER (PARTITION BY user_id) AS is_first
    FROM raw_carts
    WHERE ingested_at IS NOT NULL
), months AS (
    SELECT load_month, count(*) AS carts, count(DISTINCT user_id) AS buyers,
        count(DISTINCT user_id) FILTER (is_first) AS new_buyers,
        sum(total_quantity)::BIGINT AS total_quantity,
        coalesce(sum(discounted_total), 0)::DECIMAL(22, 2) AS discounted_revenue,
        coalesce(sum(total - discounted_total), 0)::DECIMAL(22, 2) AS discount_given,
        (sum(discounted_total) * 100)::HUGEINT AS cents
    FROM dated
    GROUP BY load_month
)
SELECT m.* EXCLUDE (cents),
    ((sign(m.cents) * ((2 * abs(m.cents) + m.carts) // (2 * m.carts)))::BIGINT * 0.01)
        ::DECIMAL(12, 2) AS average_cart_value,
    m.discounted_revenue::DOUBLE / earlier.discounted_revenue - 1 AS revenue_growth
FROM months m
LEFT JOIN months earlier
    ON earlier.load_month = m.load_month - INTERVAL 1 MONTH AND earlier.discounted_revenue > 0
