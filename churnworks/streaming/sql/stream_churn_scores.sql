-- uses: scored_customers
SELECT user_id, order_count, event_count, score, churn_prediction, max(landed_at) AS updated_at
FROM scored_customers
JOIN (SELECT id AS user_id, landed_at FROM raw_users
      UNION ALL SELECT user_id, landed_at FROM raw_orders
      UNION ALL SELECT user_id, landed_at FROM raw_events) USING (user_id)
GROUP BY ALL
