WITH RECURSIVE contacts AS (
    SELECT user_id, unnest([
        'email ' || nullif(translate(trim(email, ' '),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''),
        'phone ' || nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '')
    ]) AS contact
    FROM raw_users
), reached (user_id, other) AS (
    SELECT user_id, user_id FROM raw_users
    UNION
    SELECT r.user_id, b.user_id
    FROM reached r JOIN contacts a ON a.user_id = r.other JOIN contacts b ON b.contact = a.contact
)
SELECT r.user_id, min(other) AS cluster_id, count(DISTINCT other) AS cluster_size,
    coalesce(sum(discounted_total), 0)::DECIMAL(22, 2) AS cluster_revenue
FROM reached r LEFT JOIN raw_carts c ON c.user_id = r.other
GROUP BY r.user_id
