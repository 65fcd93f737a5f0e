-- uses: page_events, typed_orders
SELECT page, lead(page) OVER visit AS next_page,
       EXISTS (FROM typed_orders
               WHERE typed_orders.user_id = page_events.user_id
                 AND creation_date BETWEEN event_time AND event_time + INTERVAL 600 SECOND)
           AS order_follows
FROM page_events
WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND event_time IS NOT NULL
WINDOW visit AS (PARTITION BY user_id, session_id ORDER BY event_time, page)
