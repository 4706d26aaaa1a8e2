-- The dated carts of known users.
SELECT user_id, timezone('UTC', ingested_at)::DATE AS load_date,
    coalesce(discounted_total, 0) AS spent
FROM raw_carts SEMI JOIN raw_users USING (user_id)
WHERE ingested_at IS NOT NULL
