SELECT * EXCLUDE (by_date)
FROM described_products LEFT JOIN (SELECT * FROM product_sales WHERE NOT by_date) USING (product_id)
