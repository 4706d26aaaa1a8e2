-- The sales fact with each line's UTC date and month.
SELECT *, timezone('UTC', ingested_at)::DATE AS load_date,
    date_trunc('month', timezone('UTC', ingested_at))::DATE AS load_month
FROM fct_sales
