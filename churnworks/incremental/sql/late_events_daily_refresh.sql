-- uses: timed_events
SELECT event_time::DATE AS event_date, count(*) AS event_count,
       count(DISTINCT user_id) AS user_count, count(DISTINCT session_id) AS session_count,
       CASE WHEN max(landed_at) < '2025-06-01' THEN 1
            WHEN max(landed_at) < '2025-06-30' THEN 2 ELSE 3 END AS refreshed_in
FROM timed_events
GROUP BY event_date
