-- uses: gold_churn_features as features, scored_features
WITH labelled AS (
    SELECT model_version, score, churn, churn_probability
    FROM scored_features WHERE churn IS NOT NULL),
pairs AS (
    SELECT model_version, avg((sign(gone.score - kept.score) + 1) / 2) AS roc_auc
    FROM labelled gone JOIN labelled kept USING (model_version)
    WHERE gone.churn = 1 AND kept.churn = 0
    GROUP BY model_version)
SELECT model_version,
       count(*) FILTER (score >= 0 AND churn = 1) AS true_positives,
       count(*) FILTER (score >= 0 AND churn = 0) AS false_positives,
       count(*) FILTER (score < 0 AND churn = 0) AS true_negatives,
       count(*) FILTER (score < 0 AND churn = 1) AS false_negatives,
       any_value(roc_auc) AS roc_auc, avg((churn_probability - churn) ** 2) AS brier_score
FROM model_versions LEFT JOIN labelled USING (model_version) LEFT JOIN pairs USING (model_version)
GROUP BY model_version
