WITH days AS (
    SELECT category, load_date, count(*) AS lines,
        coalesce(sum(discounted_total), 0)::DECIMAL(22, 2) AS revenue
    FROM dated_sales WHERE load_date IS NOT NULL GROUP BY ALL
)
SELECT d.*,
    sum(if(d.load_date - e.load_date < 7, e.revenue, 0))::DECIMAL(22, 2) AS revenue_7d,
    sum(if(d.load_date - e.load_date BETWEEN 7 AND 13, e.revenue, 0))::DECIMAL(22, 2)
        AS previous_7d,
    sum(e.revenue)::DECIMAL(22, 2) AS revenue_to_date
FROM days d JOIN days e ON e.category IS NOT DISTINCT FROM d.category AND e.load_date <= d.load_date
GROUP BY ALL
