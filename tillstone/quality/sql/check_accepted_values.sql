SELECT log_id, source_name, target_table, status, finished_at
FROM raw_api_ingestion_log
WHERE status NOT IN ('SUCCESS', 'FAILED')
