-- uses: gold_churn_features
SELECT sha256('export-1:' || user_id) AS user_key,
       strftime(creation_date, '%m-%d-%Y %H:%M:%S') AS creation_date,
       strftime(last_transaction, '%m-%d-%Y %H:%M:%S') AS last_transaction,
       strftime(last_event, '%m-%d-%Y %H:%M:%S') AS last_event,
       age_group, canal, country, gender, order_count, total_amount, total_item, platform,
       event_count, session_count, days_since_creation, days_since_last_activity, days_last_event,
       churn
FROM gold_churn_features
