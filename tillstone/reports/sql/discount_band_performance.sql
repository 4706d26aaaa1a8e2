SELECT category, (floor(discount_percentage / 5) * 5)::INT AS band_from, count(*) AS lines,
    sum(quantity)::BIGINT AS total_quantity_sold,
    sum(discounted_total)::DECIMAL(22, 2) AS discounted_revenue,
    sum(item_total - discounted_total)::DECIMAL(22, 2) AS discount_given,
    sum(item_total - discounted_total)::DOUBLE
        / nullif(sum(item_total) FILTER (discounted_total IS NOT NULL), 0) AS effective_discount
FROM fct_sales
GROUP BY ALL
