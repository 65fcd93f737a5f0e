-- uses: bronze_users_ingest as raw_users, bronze_orders_ingest as raw_orders
-- uses: bronze_events_ingest as raw_events, gold_churn_features
SELECT * FROM gold_churn_features
