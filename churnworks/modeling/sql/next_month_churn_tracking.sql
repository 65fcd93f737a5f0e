-- uses: point_in_time_features as features, scored_features
SELECT snapshot_date, churn_prediction::INTEGER AS churn_prediction, model_version,
       count(*) AS user_count, count(*) FILTER (NOT ordered_next_30_days) AS lapsed_users,
       lapsed_users / user_count AS lapse_rate
FROM scored_features
WHERE model_version = (SELECT arg_max(log.model_version, change_id) FROM model_aliases log
                       WHERE alias_name = 'Champion' AND set_at <= snapshot_date)
GROUP BY 1, 2, 3
