-- uses: typed_orders, timed_events
WITH viewers AS (
    SELECT user_id AS viewer, event_time::DATE AS activity_date, min(event_time) AS viewed_at
    FROM timed_events
    WHERE action = 'view' AND user_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL),
clickers AS (
    SELECT *, (SELECT min(event_time) FROM timed_events
               WHERE user_id = viewer AND action = 'click' AND event_time::DATE = activity_date
                 AND event_time >= viewed_at) AS clicked_at
    FROM viewers),
buyers AS (
    SELECT *, (SELECT min(creation_date) FROM typed_orders
               WHERE user_id = viewer AND creation_date::DATE = activity_date
                 AND creation_date >= clicked_at) AS ordered_at
    FROM clickers)
SELECT activity_date, count(*) AS viewers, count(clicked_at) AS clickers,
       count(ordered_at) AS buyers
FROM buyers
GROUP BY activity_date
