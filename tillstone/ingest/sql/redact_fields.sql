WITH redacted AS (
    SELECT fetch_id AS snapshot_id, pos, id AS user_id, coalesce(json_keys(value), []) AS names,
        coalesce(if(json_type(value) = 'OBJECT',
            json_merge_patch(value, '{"password": null}'), value)::TEXT, 'null') AS raw_json
    FROM judged_values
    WHERE entity = 'snapshots'
)
SELECT snapshot_id, pos, user_id,
    list_contains(names, 'password') AS had_password,
    coalesce(array_to_string(list_sort([name FOR name IN names IF name != 'password']), ','), '')
        AS kept_keys,
    len(json_extract(raw_json, '$..password')) > 0 AS nested_password,
    raw_json
FROM redacted
