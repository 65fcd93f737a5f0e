-- uses: admitted_events
WITH starts AS (
    SELECT user_id, event_time,
           coalesce(event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
                    > INTERVAL 1800 SECOND, true) AS is_start
    FROM admitted_events
    WHERE user_id IS NOT NULL)
SELECT user_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS event_count
FROM (SELECT *, count_if(is_start) OVER (PARTITION BY user_id ORDER BY event_time) AS visit_no
      FROM starts)
GROUP BY user_id, visit_no
