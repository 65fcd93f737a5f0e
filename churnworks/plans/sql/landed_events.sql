-- Events as they read back from CSV, where empty text and null are one.
SELECT nullif(COLUMNS(* EXCLUDE (landed_at)), '') FROM raw_events
