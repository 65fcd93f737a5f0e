-- uses: timed_events
SELECT * FROM timed_events WHERE event_time BETWEEN landed_at - INTERVAL 7 DAY AND landed_at
