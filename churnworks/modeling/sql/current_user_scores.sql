-- uses: scored_customers
SELECT user_id, model_version, score, churn_probability, churn_prediction, churn
FROM scored_customers
