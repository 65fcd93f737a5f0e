-- uses: scored_customers
SELECT country,
       (row_number() OVER (PARTITION BY country
                           ORDER BY total_amount DESC, score DESC, user_id))::INTEGER AS call_rank,
       user_id, firstname, lastname, total_amount, score
FROM scored_customers
WHERE score >= 0
QUALIFY call_rank <= 100
