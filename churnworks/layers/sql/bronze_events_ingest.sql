WITH below_header AS (
    SELECT line || ',' AS line FROM event_file_lines WHERE trim(line, ' ') <> ''
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name)),
records AS (
    SELECT [nullif(if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell), '')
            FOR cell IN regexp_extract_all(line, '("(?:[^"]|"")*"|[^,"]*),', 1)] AS cells
    FROM below_header
    WHERE regexp_full_match(line, '(("([^"]|"")*"|[^,"]*),){7}'))
SELECT cells[1] AS user_id, cells[2] AS event_id, cells[3] AS platform, cells[4] AS date,
       cells[5] AS action, cells[6] AS session_id, cells[7] AS url
FROM records
