-- uses: json_line_fields
SELECT feed, file_name, line_no, field_name,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS kind,
       value ->> '$' AS field_value
FROM json_line_fields
WHERE type <> 'NULL'
  AND NOT if(feed = 'users',
             field_name IN ('id', 'firstname', 'lastname', 'email', 'address', 'canal', 'country',
                            'creation_date', 'last_activity_date', 'gender', 'age_group', 'churn'),
             field_name IN ('user_id', 'id', 'transaction_date', 'item_count', 'amount'))
