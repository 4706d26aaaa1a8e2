SELECT * EXCLUDE (entity, pull_id, page_skip) FROM fit_users WHERE entity = 'users'
