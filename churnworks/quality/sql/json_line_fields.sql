-- The last value of each top-level field of each line that is a JSON object.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS o
    FROM (SELECT 'users' AS feed, * FROM user_file_lines
          UNION ALL SELECT 'orders', * FROM order_file_lines))
SELECT feed, file_name, line_no, landed_at, field.key AS field_name, field.type, field.value
FROM objects, json_each(o) field
QUALIFY field.id = max(field.id) OVER (PARTITION BY feed, file_name, line_no, field.key)
