-- uses: timed_events
SELECT user_id, first(platform ORDER BY event_time, event_id, platform) AS platform,
       count(*) AS event_count, count(DISTINCT session_id) AS session_count,
       max(event_time) AS last_event
FROM timed_events
GROUP BY user_id
