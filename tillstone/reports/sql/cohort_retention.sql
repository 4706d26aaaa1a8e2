WITH placed AS (
    SELECT *, date_trunc('month', min(load_date) OVER (PARTITION BY user_id))::DATE AS cohort_month
    FROM customer_carts
), sizes AS (
    SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM placed GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, load_date)::INT AS months_since, cohort_size,
    count(DISTINCT user_id) AS active_customers,
    count(DISTINCT user_id) / cohort_size AS retention,
    sum(spent)::DECIMAL(22, 2) AS discounted_revenue
FROM placed JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
