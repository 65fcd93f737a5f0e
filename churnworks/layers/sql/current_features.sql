-- uses: users_upsert_latest as raw_users, gold_churn_features
SELECT * FROM gold_churn_features
