-- uses: order_totals, event_totals
SELECT user_id,
       CASE WHEN order_count > 0 AND event_count > 0 THEN 'both'
            WHEN order_count > 0 THEN 'orders_only'
            WHEN event_count > 0 THEN 'events_only'
            ELSE 'neither' END AS coverage,
       coalesce(order_count, 0) AS order_count, total_amount, total_item, last_transaction,
       platform, coalesce(event_count, 0) AS event_count,
       coalesce(session_count, 0) AS session_count, last_event
FROM (SELECT DISTINCT id AS user_id FROM raw_users WHERE id IS NOT NULL)
LEFT JOIN order_totals USING (user_id)
LEFT JOIN event_totals USING (user_id)
