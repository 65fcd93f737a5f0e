-- uses: users_upsert_latest as raw_users, silver_users
WITH tenures AS (
    SELECT canal, churn, (last_activity_date::DATE - creation_date::DATE)::INTEGER AS tenure_days
    FROM silver_users
    WHERE churn IS NOT NULL AND tenure_days >= 0),
steps AS (
    SELECT canal, tenure_days,
           (SELECT count(*) FROM tenures other
            WHERE other.canal IS NOT DISTINCT FROM leavers.canal
              AND other.tenure_days >= leavers.tenure_days) AS at_risk,
           churned
    FROM (SELECT canal, tenure_days, count(*) AS churned
          FROM tenures WHERE churn = 1 GROUP BY ALL) leavers)
SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY canal ORDER BY tenure_days) AS survival
FROM steps
