SELECT source_name, target_table, count(*) AS runs,
    count(*) FILTER (status = 'SUCCESS') AS successes,
    count(*) FILTER (status = 'FAILED') AS failures,
    coalesce(sum(rows_loaded) FILTER (status = 'SUCCESS'), 0)::BIGINT AS rows_loaded,
    max(finished_at) FILTER (status = 'SUCCESS') AS last_success_at,
    last(status ORDER BY finished_at, log_id) AS latest_status
FROM raw_api_ingestion_log
GROUP BY ALL
