SELECT * EXCLUDE (by_size) FROM user_spending WHERE NOT by_size
