WITH gaps AS (
    SELECT *, finished_at > lag(finished_at) OVER (
        PARTITION BY source_name ORDER BY finished_at, log_id) + INTERVAL 60 MINUTE AS starts
    FROM raw_api_ingestion_log
    WHERE status = 'FAILED'
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY source_name ORDER BY finished_at) AS burst
    FROM gaps
)
SELECT source_name, min(finished_at) AS first_failed_at, max(finished_at) AS last_failed_at,
    count(*) AS failures, min(log_id) AS first_log_id
FROM numbered
GROUP BY source_name, burst
