-- The user table after the paged feed was extracted and those extracts were loaded.
SELECT * EXCLUDE (entity, fetch_id, pull_id, page_skip, pos)
FROM (
    SELECT * FROM raw_users
    UNION ALL BY NAME
    SELECT u.* REPLACE (e.extracted_at AS ingested_at)
    FROM fit_users u
    JOIN walked_pages w ON w.entity = u.entity AND w.fetch_id = u.fetch_id AND w.loaded
    JOIN extract_users e ON e.pull_id = u.pull_id
)
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY pull_id DESC NULLS LAST, page_skip DESC, pos DESC) = 1
