WITH objects AS (
    SELECT CASE WHEN json_valid(line) THEN line::JSON END AS o FROM order_file_lines)
SELECT o ->> 'user_id' AS user_id, o ->> 'id' AS id, o ->> 'transaction_date' AS transaction_date,
       (o ->> 'item_count')::DOUBLE AS item_count, (o ->> 'amount')::DOUBLE AS amount
FROM objects
WHERE json_type(o) = 'OBJECT'
  AND coalesce(json_type(o, 'item_count'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
  AND coalesce(json_type(o, 'amount'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
