-- uses: silver_users
SELECT feed, column_name, bad_value, count(*) AS row_count
FROM (SELECT 'users' AS feed, 'churn' AS column_name, churn::VARCHAR AS bad_value
      FROM silver_users WHERE churn NOT IN (0, 1)
      UNION ALL SELECT 'users', 'gender', gender::VARCHAR
      FROM silver_users WHERE gender NOT IN (0, 1)
      UNION ALL SELECT 'users', 'age_group', age_group::VARCHAR
      FROM silver_users WHERE age_group NOT BETWEEN 0 AND 10
      UNION ALL SELECT 'users', 'canal', canal
      FROM silver_users WHERE canal NOT IN ('WEBAPP', 'MOBILE', 'PHONE')
      UNION ALL SELECT 'users', 'country', country
      FROM silver_users WHERE country NOT IN ('FR', 'USA', 'SPAIN')
      UNION ALL SELECT 'events', 'platform', platform
      FROM raw_events WHERE platform NOT IN ('ios', 'android', 'other')
      UNION ALL SELECT 'events', 'action', action
      FROM raw_events WHERE action NOT IN ('view', 'log', 'click'))
GROUP BY ALL
