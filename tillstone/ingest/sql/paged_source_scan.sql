SELECT entity, v.pull_id, v.page_skip, pos, id AS record_id,
    coalesce(value::TEXT, 'null') AS raw_json
FROM judged_values v JOIN walked_pages USING (entity, fetch_id)
WHERE complete AND line_number = 0
