-- uses: bronze_events_ingest
SELECT * FROM raw_events UNION ALL BY NAME SELECT * FROM bronze_events_ingest
