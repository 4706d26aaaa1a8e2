SELECT * EXCLUDE (by_size) FROM user_spending WHERE by_size
