-- The readable pages that each pull reaches, one after another, and whether each ends its pull.
WITH RECURSIVE answers AS (
    SELECT entity, pull_id, page_skip, fetch_id, fetched_at, readable,
        coalesce(total, 0) AS total, len(records) AS size
    FROM landed_documents
    WHERE entity != 'snapshots'
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY entity, pull_id, page_skip)
), steps AS (
    SELECT DISTINCT entity, pull_id, -100 AS page_skip, NULL::BIGINT AS fetch_id,
        NULL::TIMESTAMPTZ AS fetched_at, 0::BIGINT AS so_far, false AS ends
    FROM answers
    UNION ALL
    SELECT a.entity, a.pull_id, a.page_skip, a.fetch_id, a.fetched_at, s.so_far + a.size,
        a.size = 0
            OR a.entity = 'carts' AND a.page_skip + 100 >= a.total
            OR a.entity = 'users' AND s.so_far + a.size >= a.total
    FROM steps s JOIN answers a
        ON a.entity = s.entity AND a.pull_id = s.pull_id AND a.page_skip = s.page_skip + 100
    WHERE a.readable AND NOT s.ends
), judged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM refused_values r WHERE r.entity = s.entity AND r.fetch_id = s.fetch_id
    ) AS unfit
    FROM steps s
    WHERE page_skip >= 0
)
SELECT *,
    bool_or(ends) OVER pull AS complete,
    bool_or(ends) OVER pull AND NOT bool_or(unfit) OVER pull AS loaded,
    NOT bool_or(unfit) OVER (pull ORDER BY page_skip) AS counted
FROM judged
WINDOW pull AS (PARTITION BY entity, pull_id)
