WITH habits AS (
    SELECT user_id,
        ((SELECT max(load_date) FROM customer_carts) - max(load_date))::INT AS recency_days,
        count(*) AS number_of_carts, sum(spent)::DECIMAL(22, 2) AS discounted_revenue
    FROM customer_carts
    GROUP BY user_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
        AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY number_of_carts) - 1) // count(*) OVER ())::INT
        AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY discounted_revenue) - 1) // count(*) OVER ())::INT
        AS monetary_score
FROM habits
