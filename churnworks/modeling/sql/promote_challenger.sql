-- uses: gold_churn_features as features, scored_features
WITH contest AS (
    SELECT alias_name, model_version,
           (SELECT count(*) FROM scored_features scored
            WHERE scored.model_version = model_versions.model_version
              AND churn_prediction = churn) AS hits
    FROM (SELECT alias_name, arg_max(model_version, change_id) AS model_version
          FROM model_aliases GROUP BY alias_name) JOIN model_versions USING (model_version)),
log AS (
    SELECT change_id, alias_name, model_version, set_at FROM model_aliases
    UNION ALL
    SELECT (SELECT max(change_id) + 1 FROM model_aliases), 'Champion', model_version,
           TIMESTAMP '2025-07-01'
    FROM contest
    WHERE alias_name = 'Challenger'
      AND hits > (SELECT hits FROM contest WHERE alias_name = 'Champion'))
SELECT *, change_id = max(change_id) OVER (PARTITION BY alias_name) AS in_force FROM log
