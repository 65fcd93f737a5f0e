SELECT id AS order_id, user_id, landed_at AS order_landed_at,
       if(first_seen IS NULL, 'waiting', 'released') AS status,
       if(first_seen IS NULL, NULL, greatest(landed_at, first_seen)) AS released_at, country
FROM raw_orders
LEFT JOIN (SELECT id AS user_id, min(landed_at) AS first_seen,
                  first(country ORDER BY landed_at, country) AS country
           FROM raw_users GROUP BY id) USING (user_id)
WHERE user_id IS NOT NULL
