-- uses: old_and_new_users as raw_users, old_and_new_orders as raw_orders
-- uses: old_and_new_events as raw_events, gold_churn_features
SELECT * FROM gold_churn_features
