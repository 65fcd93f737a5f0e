-- uses: admitted_events
SELECT date_trunc('hour', event_time) AS hour_start, platform, count(*) AS event_count,
       count(*) FILTER (action = 'click') AS click_count, count(DISTINCT user_id) AS user_count
FROM admitted_events
GROUP BY ALL
