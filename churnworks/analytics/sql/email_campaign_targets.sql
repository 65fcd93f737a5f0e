-- uses: scored_customers, users_upsert_latest
SELECT row_number() OVER (ORDER BY score DESC, user_id) AS target_rank, user_id, email, score
FROM scored_customers
WHERE user_id IN (SELECT id FROM users_upsert_latest WHERE email <> '')
QUALIFY target_rank <= ceil(count(*) OVER () / 10)
