-- uses: typed_orders
SELECT feed,
       CASE WHEN owner IS NULL THEN 'no_user_id'
            WHEN NOT EXISTS (FROM raw_users WHERE id = owner) THEN 'unknown_user'
            WHEN NOT EXISTS (FROM raw_orders WHERE user_id = owner) THEN 'no_orders'
            WHEN NOT EXISTS (FROM raw_events WHERE user_id = owner) THEN 'no_events'
            ELSE 'in_gold' END AS fate,
       count(*) AS row_count, count(DISTINCT owner) AS user_count,
       sum(amount)::BIGINT AS total_amount
FROM (SELECT 'orders' AS feed, user_id AS owner, amount FROM typed_orders
      UNION ALL SELECT 'users', id, NULL FROM raw_users
      UNION ALL SELECT 'events', user_id, NULL FROM raw_events)
GROUP BY feed, fate
