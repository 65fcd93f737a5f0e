-- uses: users_upsert_latest, page_events
SELECT page, count(DISTINCT id) AS visitors, count(DISTINCT id) FILTER (churn) AS churned_visitors,
       churned_visitors / visitors AS churn_rate
FROM page_events JOIN users_upsert_latest ON id = user_id
WHERE churn IS NOT NULL
GROUP BY page
