-- uses: admitted_events
SELECT user_id, event_time AS last_seen, event_time + INTERVAL 720 HOUR AS alert_at,
       lead(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS returned_at
FROM (SELECT DISTINCT user_id, event_time FROM admitted_events
      WHERE user_id IS NOT NULL AND event_time <= '2025-07-01')
QUALIFY alert_at <= coalesce(returned_at, TIMESTAMP '2025-07-01')
