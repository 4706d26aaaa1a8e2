WITH numbered AS (
    SELECT *, count(*) FILTER (status = 'SUCCESS') OVER feed AS successes,
        lead(finished_at) OVER feed AS next_at
    FROM raw_api_ingestion_log
    WHERE status IN ('SUCCESS', 'FAILED')
    WINDOW feed AS (PARTITION BY source_name, target_table ORDER BY finished_at, log_id)
)
SELECT first(log_id ORDER BY finished_at, log_id) AS first_log_id, source_name, target_table,
    count(*) AS failures, min(finished_at) AS first_failed_at, max(finished_at) AS last_failed_at,
    last(next_at ORDER BY finished_at, log_id) AS recovered_at
FROM numbered
WHERE status = 'FAILED'
GROUP BY source_name, target_table, successes
