-- uses: bronze_users_ingest
SELECT * FROM raw_users UNION ALL BY NAME SELECT * FROM bronze_users_ingest
