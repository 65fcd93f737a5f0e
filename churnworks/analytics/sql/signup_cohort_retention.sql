-- uses: silver_users, typed_orders, timed_events
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT user_id, date_trunc('month', min(creation_date))::DATE AS cohort_month
          FROM silver_users WHERE user_id IS NOT NULL GROUP BY user_id)),
activity AS (
    SELECT user_id, date_trunc('month', creation_date)::DATE AS activity_month FROM typed_orders
    UNION SELECT user_id, date_trunc('month', event_time)::DATE FROM timed_events)
SELECT cohort_month, activity_month, cohort_size, count(*) AS active_users,
       count(*) / cohort_size AS retention
FROM members JOIN activity USING (user_id)
WHERE activity_month >= cohort_month
GROUP BY cohort_month, activity_month, cohort_size
