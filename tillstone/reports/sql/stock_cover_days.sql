WITH recent AS (
    SELECT product_id, sum(quantity) AS units FROM dated_sales
    WHERE load_date > (SELECT max(load_date) - 30 FROM dated_sales)
    GROUP BY ALL
)
SELECT product_id, stock AS current_stock, coalesce(units, 0)::BIGINT AS units_30d,
    if(units_30d > 0 AND stock IS NOT NULL, 30 * greatest(stock, 0)::DOUBLE / units_30d, NULL)
        AS cover_days,
    if(stock IS NULL, NULL, greatest(units_30d - greatest(stock, 0), 0)) AS shortfall
FROM raw_products LEFT JOIN recent USING (product_id)
