WITH deliveries AS (
    SELECT id, landed_at, address, canal, country, churn,
           json_array(address, canal, country, churn)::VARCHAR AS state
    FROM raw_users
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, landed_at
                               ORDER BY address DESC, canal DESC, country DESC, churn DESC) = 1),
changes AS (
    SELECT * FROM deliveries
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY landed_at))
SELECT id AS user_id, (row_number() OVER in_order)::INTEGER AS version_no, address, canal, country,
       churn, landed_at AS valid_from, lead(landed_at) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY id ORDER BY landed_at)
