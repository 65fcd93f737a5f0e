-- Raw events with their parsed time.
SELECT *,
       CASE WHEN regexp_full_match(date, '\d\d-\d\d-\d{4} \d\d:\d\d:\d\d') AND date[7:10] <> '0000'
            THEN try_strptime(date, '%m-%d-%Y %H:%M:%S') END AS event_time
FROM raw_events
