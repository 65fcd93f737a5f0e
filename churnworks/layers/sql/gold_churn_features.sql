-- uses: silver_users, order_totals, event_totals
SELECT *,
       (DATE '2025-07-01' - creation_date::DATE)::INTEGER AS days_since_creation,
       (DATE '2025-07-01' - last_activity_date::DATE)::INTEGER AS days_since_last_activity,
       (DATE '2025-07-01' - last_event::DATE)::INTEGER AS days_last_event
FROM silver_users JOIN order_totals USING (user_id) JOIN event_totals USING (user_id)
