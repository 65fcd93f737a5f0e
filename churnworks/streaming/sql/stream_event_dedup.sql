SELECT DISTINCT * EXCLUDE (landed_at) FROM raw_events
