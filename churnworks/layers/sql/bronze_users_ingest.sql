WITH objects AS (
    SELECT CASE WHEN json_valid(line) THEN line::JSON END AS o FROM user_file_lines)
SELECT o ->> 'id' AS id, o ->> 'firstname' AS firstname, o ->> 'lastname' AS lastname,
       o ->> 'email' AS email, o ->> 'address' AS address, o ->> 'canal' AS canal,
       o ->> 'country' AS country, o ->> 'creation_date' AS creation_date,
       o ->> 'last_activity_date' AS last_activity_date,
       (o ->> 'gender')::DOUBLE AS gender, (o ->> 'age_group')::DOUBLE AS age_group,
       (o ->> 'churn')::BOOLEAN AS churn
FROM objects
WHERE json_type(o) = 'OBJECT'
  AND coalesce(json_type(o, 'gender'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
  AND coalesce(json_type(o, 'age_group'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
  AND coalesce(json_type(o, 'churn'), 'NULL') IN ('NULL', 'BOOLEAN')
