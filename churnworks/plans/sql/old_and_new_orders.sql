-- uses: bronze_orders_ingest
SELECT * FROM raw_orders UNION ALL BY NAME SELECT * FROM bronze_orders_ingest
