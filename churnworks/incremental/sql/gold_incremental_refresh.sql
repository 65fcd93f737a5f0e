-- uses: gold_churn_features
SELECT *
FROM gold_churn_features
JOIN (SELECT user_id,
             CASE WHEN max(landed_at) < '2025-06-01' THEN 1
                  WHEN max(landed_at) < '2025-06-30' THEN 2 ELSE 3 END AS refreshed_in
      FROM (SELECT id AS user_id, landed_at FROM raw_users
            UNION ALL SELECT user_id, landed_at FROM raw_orders
            UNION ALL SELECT user_id, landed_at FROM raw_events)
      GROUP BY user_id) USING (user_id)
