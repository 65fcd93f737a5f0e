-- uses: check_unique_keys, check_not_null, check_accepted_values, check_relationships
-- uses: negative_total_quarantine
SELECT *, failures = 0 AS passed
FROM (SELECT 'users_id_unique' AS test_name, count(*) AS failures
      FROM check_unique_keys WHERE feed = 'users'
      UNION ALL SELECT 'users_id_not_null', count(*) FROM check_not_null
      UNION ALL SELECT 'users_churn_accepted', count(*)
      FROM check_accepted_values WHERE column_name = 'churn'
      UNION ALL SELECT 'orders_id_unique', count(*) FROM check_unique_keys WHERE feed = 'orders'
      UNION ALL SELECT 'orders_user_exists', count(*) FROM check_relationships WHERE feed = 'orders'
      UNION ALL SELECT 'orders_total_not_negative', count(*) FROM negative_total_quarantine)
