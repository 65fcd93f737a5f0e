-- uses: typed_orders, timed_events
WITH lags AS (
    SELECT feed, landed_at::DATE AS landing_date,
           floor((epoch_us(landed_at) - epoch_us(happened_at)) / 1e6)::BIGINT AS lag
    FROM (SELECT 'orders' AS feed, landed_at, creation_date AS happened_at FROM typed_orders
          UNION ALL SELECT 'events', landed_at, event_time FROM timed_events))
SELECT feed, landing_date, count(*) AS row_count, count(*) - count(lag) AS undated_rows,
       count(*) FILTER (lag < 0) AS early_rows, count(*) FILTER (lag > 86400) AS late_rows,
       list(lag ORDER BY lag)[(count(lag) * 50 + 99) // 100] AS median_lag,
       list(lag ORDER BY lag)[(count(lag) * 95 + 99) // 100] AS p95_lag
FROM lags
GROUP BY feed, landing_date
