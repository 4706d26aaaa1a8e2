SELECT user_id, first_name, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS full_name,
    * EXCLUDE (user_id, first_name, last_name, address_line)
FROM raw_users
