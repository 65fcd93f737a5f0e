-- uses: json_line_fields
WITH lines AS (
    SELECT *, trim(line, ' ') = '' AS blank
    FROM (SELECT 'users' AS feed, * FROM user_file_lines
          UNION ALL SELECT 'orders', * FROM order_file_lines
          UNION ALL SELECT 'events', * FROM event_file_lines)),
mistyped AS (
    SELECT DISTINCT feed, file_name, line_no, true AS is_mistyped
    FROM json_line_fields
    WHERE feed || '.' || field_name
              IN ('users.gender', 'users.age_group', 'orders.item_count', 'orders.amount')
          AND type NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
       OR feed = 'users' AND field_name = 'churn' AND type NOT IN ('NULL', 'BOOLEAN')),
examined AS (
    SELECT *,
           blank OR feed = 'events'
               AND line_no = min(line_no) FILTER (NOT blank) OVER (PARTITION BY feed, file_name)
               AS skipped,
           CASE WHEN feed = 'events'
                THEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"]*),){7}')
                ELSE json_valid(line) AND regexp_matches(line, '^\s*\{') AND is_mistyped IS NULL
                END AS parses
    FROM lines LEFT JOIN mistyped USING (feed, file_name, line_no)),
files AS (
    SELECT feed, file_name, min(landed_at) AS landed_at, count(*) AS line_count,
           count(*) FILTER (skipped) AS skipped_lines,
           count(*) FILTER (NOT skipped AND parses) AS good_lines,
           count(*) FILTER (NOT skipped AND NOT parses) AS rejected_lines,
           list(line ORDER BY line_no) AS content
    FROM examined
    GROUP BY feed, file_name)
SELECT * EXCLUDE (content),
       nullif(first(file_name) OVER (PARTITION BY feed, content ORDER BY landed_at, file_name),
              file_name) AS copy_of
FROM files
