SELECT id AS user_id,
       sha1(email) AS email,
       CASE WHEN regexp_full_match(creation_date, '\d\d-\d\d-\d{4} \d\d:\d\d:\d\d')
                 AND creation_date[7:10] <> '0000'
            THEN try_strptime(creation_date, '%m-%d-%Y %H:%M:%S') END AS creation_date,
       CASE WHEN regexp_full_match(last_activity_date, '\d\d-\d\d-\d{4} \d\d:\d\d:\d\d')
                 AND last_activity_date[7:10] <> '0000'
            THEN try_strptime(last_activity_date, '%m-%d-%Y %H:%M:%S') END AS last_activity_date,
       array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN split(firstname, ' ')], ' ')
           AS firstname,
       array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN split(lastname, ' ')], ' ')
           AS lastname,
       address, canal, country,
       TRY_CAST(trunc(gender) AS INTEGER) AS gender,
       TRY_CAST(trunc(age_group) AS INTEGER) AS age_group,
       churn::INTEGER AS churn
FROM raw_users
