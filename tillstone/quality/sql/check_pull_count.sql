WITH attempts AS (
    SELECT *, fetch_id = max(fetch_id) OVER (PARTITION BY entity, pull_id, page_skip) AS counts
    FROM landed_documents
    WHERE entity != 'snapshots'
), pulls AS (
    SELECT entity, a.pull_id,
        count(DISTINCT fetch_id) FILTER (counts) AS pages,
        count(DISTINCT fetch_id) FILTER (counts AND NOT readable) AS unreadable_pages,
        count(DISTINCT fetch_id) FILTER (NOT counts) AS retries,
        max(total) FILTER (counts) AS declared_total,
        count(pos) FILTER (counts) AS records,
        count(DISTINCT id) FILTER (counts) AS distinct_ids
    FROM attempts a
    LEFT JOIN (SELECT * FROM judged_values WHERE line_number = 0) USING (entity, fetch_id)
    GROUP BY ALL
)
SELECT *,
    CASE
        WHEN unreadable_pages > 0 THEN 'unreadable'
        WHEN declared_total IS NULL THEN 'undeclared'
        WHEN records != declared_total THEN 'mismatch'
        WHEN distinct_ids < records THEN 'too_few_ids'
        ELSE 'ok'
    END AS verdict
FROM pulls
