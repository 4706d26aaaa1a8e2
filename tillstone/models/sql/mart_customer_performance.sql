SELECT * EXCLUDE (ingested_at) FROM int_user_cart_summary
