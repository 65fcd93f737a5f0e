SELECT feed, key_value, count(*) AS row_count
FROM (SELECT 'users' AS feed, id AS key_value FROM raw_users
      UNION ALL SELECT 'orders', id FROM raw_orders
      UNION ALL SELECT 'events', event_id FROM raw_events)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
