-- uses: typed_orders, timed_events
SELECT order_id, user_id, creation_date AS ordered_at, click_id, clicked_at
FROM typed_orders placed
LEFT JOIN LATERAL (
    SELECT event_id AS click_id, event_time AS clicked_at
    FROM timed_events
    WHERE timed_events.user_id = placed.user_id AND action = 'click'
      AND event_time BETWEEN creation_date - INTERVAL 1800 SECOND AND creation_date
    ORDER BY event_time DESC, event_id DESC
    LIMIT 1) ON true
