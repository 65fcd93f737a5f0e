SELECT user_id, session_id, event_id, date, platform, action, url FROM raw_events
