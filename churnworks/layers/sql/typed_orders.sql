-- Raw orders with their numbers and time typed, and their other columns kept.
SELECT * REPLACE (
           TRY_CAST(trunc(amount) AS INTEGER) AS amount,
           TRY_CAST(trunc(item_count) AS INTEGER) AS item_count),
       id AS order_id,
       CASE WHEN regexp_full_match(transaction_date, '\d\d-\d\d-\d{4} \d\d:\d\d:\d\d')
                 AND transaction_date[7:10] <> '0000'
            THEN try_strptime(transaction_date, '%m-%d-%Y %H:%M:%S') END AS creation_date
FROM raw_orders
