-- uses: scored_customers
WITH numbered AS (
    SELECT *, 10 * (row_number() OVER (ORDER BY score DESC, user_id) - 1) // count(*) OVER () + 1
               AS tenth
    FROM scored_customers
    WHERE churn IS NOT NULL)
SELECT tenth::INTEGER AS decile, count(*) AS user_count, sum(churn)::BIGINT AS churners,
       avg(churn_probability) AS mean_probability, avg(churn) AS churn_rate,
       avg(churn) / (SELECT nullif(avg(churn), 0) FROM numbered) AS lift,
       sum(sum(churn)) OVER (ORDER BY tenth) / (SELECT nullif(sum(churn), 0) FROM numbered)
           AS captured_share
FROM numbered
GROUP BY tenth
