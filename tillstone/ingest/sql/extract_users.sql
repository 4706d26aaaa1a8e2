WITH written AS (
    SELECT w.pull_id, 'shop_users' AS source, max(w.fetched_at) AS extracted_at,
        count(v.pos) AS total_users, count(DISTINCT v.id) AS distinct_users
    FROM walked_pages w LEFT JOIN judged_values v USING (entity, fetch_id)
    WHERE entity = 'users' AND complete
    GROUP BY ALL
)
SELECT pull_id, if(source IS NULL, 'FAILED', 'SUCCESS') AS status, written.* EXCLUDE (pull_id)
FROM (SELECT DISTINCT pull_id FROM user_pages) LEFT JOIN written USING (pull_id)
