SELECT * FROM raw_users
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY landed_at DESC, firstname DESC, lastname DESC, email DESC, address DESC, canal DESC,
             country DESC, creation_date DESC, last_activity_date DESC, gender DESC,
             age_group DESC, churn DESC) = 1
