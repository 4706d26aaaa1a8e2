-- Fit user records of pages and snapshots as rows of the user table.
SELECT entity, fetch_id, pull_id, page_skip, pos, id AS user_id,
    value ->> '$.firstName' AS first_name,
    value ->> '$.lastName' AS last_name,
    value ->> '$.maidenName' AS maiden_name,
    try_cast(value ->> '$.age' AS DECIMAL(20, 0))::INT AS age,
    value ->> '$.gender' AS gender,
    value ->> '$.email' AS email,
    value ->> '$.phone' AS phone,
    value ->> '$.username' AS username,
    try_cast(value ->> '$.birthDate' AS DATE) AS birth_date,
    value ->> '$.image' AS image_url,
    value ->> '$.address.address' AS address_line,
    value ->> '$.address.city' AS address_city,
    value ->> '$.address.state' AS address_state,
    value ->> '$.address.country' AS address_country,
    value ->> '$.company.name' AS company_name,
    json_merge_patch(value, '{"password": null}')::TEXT AS raw_json,
    fetched_at AS ingested_at
FROM judged_values
WHERE fit AND target_table = 'raw_users'
