SELECT timezone('UTC', date_trunc('hour', timezone('UTC', d.fetched_at))) AS hour_start,
    count(DISTINCT fetch_id) AS responses,
    count(*) FILTER (NOT readable) AS unreadable_responses,
    count(*) FILTER (line_number = 0) AS carts,
    count(*) FILTER (line_number > 0) AS lines
FROM landed_documents d LEFT JOIN landed_values USING (entity, fetch_id)
WHERE entity = 'carts'
GROUP BY ALL
