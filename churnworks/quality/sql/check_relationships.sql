SELECT *
FROM (SELECT 'orders' AS feed, id AS record_id, user_id FROM raw_orders
      UNION ALL SELECT 'events', event_id, user_id FROM raw_events)
WHERE user_id IS NOT NULL AND NOT EXISTS (FROM raw_users WHERE id = user_id)
