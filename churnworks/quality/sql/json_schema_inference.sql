-- uses: json_line_fields
WITH typed AS (
    SELECT *,
           CASE WHEN type IN ('BIGINT', 'UBIGINT')
                THEN if(TRY_CAST(value::VARCHAR AS BIGINT) IS NULL, 'double', 'bigint')
                ELSE lower(nullif(type, 'NULL')) END AS kind
    FROM json_line_fields)
SELECT feed, field_name,
       CASE WHEN count(DISTINCT kind) = 1 THEN replace(min(kind), 'varchar', 'string')
            WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(*) AS present_count, count(*) - count(kind) AS null_count,
       min(landed_at) AS first_landed_at
FROM typed
GROUP BY feed, field_name
