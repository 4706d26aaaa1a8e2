SELECT row_number() OVER (ORDER BY discounted_revenue DESC NULLS LAST, user_id)::INT AS place,
    user_id, full_name, address_country, number_of_carts, discounted_revenue
FROM mart_customer_performance
QUALIFY place <= 10
