-- uses: silver_users
SELECT * FROM silver_users WHERE user_id IS NULL
