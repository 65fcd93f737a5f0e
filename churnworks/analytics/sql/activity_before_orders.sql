-- uses: typed_orders, timed_events
SELECT order_id, user_id, creation_date AS ordered_at, events_last_hour, events_last_week,
       last_event_at
FROM typed_orders placed,
     (SELECT count(*) FILTER (age <= 3600) AS events_last_hour,
             count(*) FILTER (age <= 604800) AS events_last_week, max(event_time) AS last_event_at
      FROM (SELECT event_time, date_diff('second', event_time, placed.creation_date) AS age
            FROM timed_events
            WHERE timed_events.user_id = placed.user_id AND event_time <= placed.creation_date))
