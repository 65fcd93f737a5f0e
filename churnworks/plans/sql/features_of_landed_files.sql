-- uses: landed_events as raw_events, gold_churn_features
SELECT * FROM gold_churn_features
