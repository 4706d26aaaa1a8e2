SELECT category, count(*) AS lines,
    if(count(DISTINCT x) > 1, regr_intercept(quantity, x), NULL) AS intercept,
    if(count(DISTINCT x) > 1, regr_slope(quantity, x), NULL) AS slope,
    if(count(DISTINCT x) > 1 AND count(DISTINCT quantity) > 1, regr_r2(quantity, x), NULL)
        AS r_squared
FROM (SELECT category, quantity, discount_percentage::DOUBLE AS x FROM fct_sales)
WHERE quantity IS NOT NULL AND x IS NOT NULL
GROUP BY category
