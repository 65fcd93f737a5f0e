-- uses: silver_users, typed_orders, timed_events
SELECT user_id, row_number() OVER in_order AS seq_no, kind, record_id, happened_at,
       date_diff('second', lag(happened_at) OVER in_order, happened_at) AS seconds_since_previous
FROM (SELECT user_id, 1 AS kind_no, 'signup' AS kind, user_id AS record_id,
             creation_date AS happened_at FROM silver_users
      UNION ALL SELECT user_id, 2, 'event', event_id, event_time FROM timed_events
      UNION ALL SELECT user_id, 3, 'order', order_id, creation_date FROM typed_orders)
WHERE user_id IS NOT NULL AND happened_at IS NOT NULL
WINDOW in_order AS (PARTITION BY user_id ORDER BY happened_at, kind_no, record_id)
