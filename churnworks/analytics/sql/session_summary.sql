-- uses: timed_events
SELECT session_id, user_id, count(*) AS event_count,
       count(*) FILTER (action = 'view') AS view_count,
       count(*) FILTER (action = 'click') AS click_count,
       min(event_time) AS started_at, max(event_time) AS ended_at,
       first(url ORDER BY event_time, url) FILTER (event_time IS NOT NULL) AS entry_url,
       first(url ORDER BY event_time DESC, url DESC) FILTER (event_time IS NOT NULL) AS exit_url
FROM timed_events
WHERE session_id IS NOT NULL
GROUP BY session_id, user_id
