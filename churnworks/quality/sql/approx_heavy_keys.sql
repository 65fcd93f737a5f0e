SELECT name AS column_name, value AS key_value, count(*) AS row_estimate
FROM (UNPIVOT (SELECT user_id, session_id, url FROM raw_events) ON COLUMNS(*))
GROUP BY ALL
HAVING count(*) * 200 >= (SELECT count(*) FROM raw_events)
