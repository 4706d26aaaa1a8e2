SELECT row_number() OVER (
        ORDER BY discounted_revenue DESC NULLS LAST, category NULLS LAST)::INT AS place,
    category, total_quantity_sold, discounted_revenue, number_of_cart_lines
FROM mart_category_performance
QUALIFY place <= 10
