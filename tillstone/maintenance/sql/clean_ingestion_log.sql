SELECT log_id, source_name, regexp_replace(l.target_table, '^staging[.]', 'raw.') AS target_table,
    CASE
        WHEN status NOT IN ('SUCCESS', 'FAILED') THEN 'bad_status'
        WHEN finished_at < started_at THEN 'bad_times'
        WHEN l.target_table LIKE 'staging.%' THEN 'relabelled'
        ELSE 'kept'
    END AS outcome
FROM raw_api_ingestion_log l
