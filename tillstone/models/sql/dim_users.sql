SELECT * EXCLUDE (maiden_name, image_url, raw_json) FROM stg_users
