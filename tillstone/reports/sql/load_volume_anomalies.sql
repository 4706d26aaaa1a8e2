WITH compared AS (
    SELECT *, list(rows_loaded) OVER (
        PARTITION BY source_name, target_table ORDER BY finished_at, log_id
        ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS earlier
    FROM raw_api_ingestion_log
    WHERE status = 'SUCCESS'
)
SELECT log_id, source_name, target_table, finished_at, rows_loaded,
    list_sort(earlier)[4] AS usual_rows,
    CASE WHEN 2 * rows_loaded::BIGINT < usual_rows THEN 'low'
        WHEN rows_loaded > 2 * usual_rows::BIGINT THEN 'high' END AS direction
FROM compared
WHERE len(earlier) = 7 AND direction IS NOT NULL
