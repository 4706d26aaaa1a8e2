SELECT fetch_id AS snapshot_id, total AS declared_count,
    if(readable, len(records), NULL) AS actual_count,
    CASE
        WHEN NOT readable THEN 'unreadable'
        WHEN len(records) = 0 THEN 'empty'
        WHEN total IS NULL THEN 'undeclared'
        WHEN total != len(records) THEN 'mismatch'
        ELSE 'ok'
    END AS verdict
FROM landed_documents
WHERE entity = 'snapshots'
