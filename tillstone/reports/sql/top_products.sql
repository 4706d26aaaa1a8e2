SELECT row_number() OVER (ORDER BY discounted_revenue DESC NULLS LAST, product_id)::INT AS place,
    product_id, product_title, category, brand, total_quantity_sold, discounted_revenue
FROM mart_product_performance
QUALIFY place <= 10
