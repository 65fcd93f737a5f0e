-- uses: scored_customers
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY term.points DESC, term.term_id))::INTEGER
           AS reason_rank,
       term.term_id, term.feature, term.points, score
FROM (SELECT user_id, score, unnest(terms) AS term FROM scored_customers WHERE score >= 0)
WHERE term.points > 0
QUALIFY reason_rank <= 3
