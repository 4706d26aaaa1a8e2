SELECT user_id, first_name, concat(first_name, ' ', last_name) AS full_name,
    * EXCLUDE (user_id, first_name, last_name, maiden_name, image_url, address_line)
FROM load_users
