-- uses: users_upsert_latest as raw_users, silver_users, typed_orders, timed_events
WITH days AS (SELECT make_date(2025, range::INTEGER, 1) AS snapshot_date FROM range(2, 7)),
bought AS (
    SELECT snapshot_date, user_id, count(*) AS order_count, sum(amount)::BIGINT AS total_amount,
           sum(item_count)::BIGINT AS total_item, max(creation_date) AS last_order
    FROM days JOIN typed_orders ON creation_date < snapshot_date AND landed_at <= snapshot_date
    GROUP BY ALL),
browsed AS (
    SELECT snapshot_date, user_id,
           first(platform ORDER BY event_time, event_id, platform) AS platform,
           count(*) AS event_count, count(DISTINCT session_id) AS session_count,
           max(event_time) AS last_event
    FROM days JOIN timed_events ON event_time < snapshot_date AND landed_at <= snapshot_date
    GROUP BY snapshot_date, user_id)
SELECT snapshot_date, user_id, age_group, canal, country, gender, order_count, total_amount,
       total_item, platform, event_count, session_count,
       (snapshot_date - creation_date::DATE)::INTEGER AS days_since_creation,
       (snapshot_date - greatest(last_order, last_event)::DATE)::INTEGER
           AS days_since_last_activity,
       (snapshot_date - last_event::DATE)::INTEGER AS days_last_event,
       EXISTS (FROM typed_orders later
               WHERE later.user_id = bought.user_id
                 AND later.creation_date >= bought.snapshot_date
                 AND later.creation_date < bought.snapshot_date + 30) AS ordered_next_30_days
FROM bought JOIN browsed USING (snapshot_date, user_id) JOIN silver_users USING (user_id)
