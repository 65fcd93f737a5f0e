-- uses: landed_events
WITH profiles AS (
    SELECT 'users' AS feed, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)),
                sum(length(COLUMNS(*)::VARCHAR))]::BIGINT[]
        FROM (SELECT * EXCLUDE (landed_at) FROM raw_users)) ON COLUMNS(*))
    UNION ALL
    SELECT 'orders', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)),
                sum(length(COLUMNS(*)::VARCHAR))]::BIGINT[]
        FROM (SELECT * EXCLUDE (landed_at) FROM raw_orders)) ON COLUMNS(*))
    UNION ALL
    SELECT 'events', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)),
                sum(length(COLUMNS(*)))]::BIGINT[]
        FROM landed_events) ON COLUMNS(*)))
SELECT feed, name AS column_name, value[1] AS row_count, value[1] - value[2] AS null_count,
       value[3] AS distinct_count,
       CASE WHEN name NOT IN ('gender', 'age_group', 'churn', 'item_count', 'amount')
            THEN coalesce(value[4], 0) END AS total_chars
FROM profiles
