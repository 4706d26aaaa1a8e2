SELECT * EXCLUDE (entity, fetch_id, pull_id, page_skip, pos, raw_json)
FROM (
    SELECT * FROM raw_users
    UNION ALL BY NAME
    SELECT * FROM fit_users
    WHERE entity = 'snapshots' AND fetch_id IN (SELECT snapshot_id FROM accepted_snapshots)
)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY fetch_id DESC NULLS LAST, pos DESC) = 1
