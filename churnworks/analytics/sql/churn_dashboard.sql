-- uses: scored_customers
SELECT dimension, segment, count(*) AS user_count, count(churn) AS labelled_users,
       avg(churn) AS churn_rate, count(*) FILTER (score >= 0) AS predicted_churners,
       coalesce(sum(amount), 0)::BIGINT AS total_amount,
       coalesce(sum(amount) FILTER (score >= 0), 0)::BIGINT AS amount_at_risk
FROM (SELECT churn, score, total_amount AS amount,
             unnest(['country', 'canal', 'platform', 'gender', 'age_group', 'all']) AS dimension,
             unnest([country, canal, platform, gender::VARCHAR, age_group::VARCHAR, 'all'])
                 AS segment
      FROM scored_customers)
GROUP BY dimension, segment
