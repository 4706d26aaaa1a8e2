SELECT grouping(category) = 0 AS by_category, grouping(user_country) = 0 AS by_country,
    grouping(load_month) = 0 AS by_month, category, user_country, load_month, count(*) AS lines,
    count(DISTINCT cart_id) AS carts, count(DISTINCT user_id) AS customers,
    sum(quantity)::BIGINT AS total_quantity_sold, sum(item_total)::DECIMAL(22, 2) AS gross_revenue,
    sum(discounted_total)::DECIMAL(22, 2) AS discounted_revenue
FROM dated_sales
GROUP BY CUBE (category, user_country, load_month)
HAVING count(*) > 0
