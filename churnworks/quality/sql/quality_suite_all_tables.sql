-- uses: quality_suite, check_unique_keys, check_accepted_values, check_relationships
-- uses: gold_churn_features
SELECT *, failures = 0 AS passed
FROM (SELECT test_name, failures FROM quality_suite
      UNION ALL SELECT 'events_id_unique', count(*) FROM check_unique_keys WHERE feed = 'events'
      UNION ALL SELECT 'events_user_exists', count(*) FROM check_relationships WHERE feed = 'events'
      UNION ALL SELECT coded || '_accepted', count(bad_value)
      FROM unnest(['users_gender', 'users_age_group', 'users_canal', 'users_country',
                   'events_platform', 'events_action']) codes(coded)
      LEFT JOIN check_accepted_values ON coded = feed || '_' || column_name
      GROUP BY coded
      UNION ALL SELECT 'features_user_unique', count(*)
      FROM (SELECT user_id FROM gold_churn_features GROUP BY ALL HAVING count(*) > 1)
      UNION ALL SELECT 'features_user_not_null', count(*) - count(user_id) FROM gold_churn_features
      UNION ALL SELECT 'features_label_not_null', count(*) - count(churn) FROM gold_churn_features)
