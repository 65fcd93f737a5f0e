-- uses: gold_churn_features as features, scored_features, champion_version
SELECT churn_prediction,
       * EXCLUDE (model_version, terms, score, churn_probability, churn_prediction)
FROM scored_features
WHERE model_version = (FROM champion_version)
