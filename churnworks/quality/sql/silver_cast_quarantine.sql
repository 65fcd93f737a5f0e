WITH times AS (
    SELECT 'users' AS feed, id AS record_id, 'creation_date' AS column_name,
           creation_date AS raw_text FROM raw_users
    UNION ALL SELECT 'users', id, 'last_activity_date', last_activity_date FROM raw_users
    UNION ALL SELECT 'orders', id, 'transaction_date', transaction_date FROM raw_orders
    UNION ALL SELECT 'events', event_id, 'date', date FROM raw_events),
numbers AS (
    SELECT 'users' AS feed, id AS record_id, 'gender' AS column_name, gender AS raw_number
    FROM raw_users
    UNION ALL SELECT 'users', id, 'age_group', age_group FROM raw_users
    UNION ALL SELECT 'orders', id, 'item_count', item_count FROM raw_orders
    UNION ALL SELECT 'orders', id, 'amount', amount FROM raw_orders)
SELECT feed, record_id, column_name, 'bad_time' AS reason, raw_text, NULL::DOUBLE AS raw_number
FROM times
WHERE raw_text IS NOT NULL
  AND (NOT regexp_full_match(raw_text, '\d\d-\d\d-\d{4} \d\d:\d\d:\d\d') OR raw_text[7:10] = '0000'
       OR try_strptime(raw_text, '%m-%d-%Y %H:%M:%S') IS NULL)
UNION ALL
SELECT feed, record_id, column_name, 'bad_number', NULL, raw_number
FROM numbers
WHERE raw_number IS NOT NULL AND TRY_CAST(trunc(raw_number) AS INTEGER) IS NULL
