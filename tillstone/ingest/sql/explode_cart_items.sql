SELECT * EXCLUDE (pull_id, page_skip) FROM fit_lines
