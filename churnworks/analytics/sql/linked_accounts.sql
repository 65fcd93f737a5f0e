WITH RECURSIVE details AS (
    SELECT id, 'email' AS kind, lower(trim(email, ' ')) AS detail
    FROM raw_users WHERE NOT ends_with(detail, '.invalid')
    UNION SELECT id, 'address', lower(trim(address, ' ')) FROM raw_users),
links AS (
    SELECT DISTINCT one.id AS linked_from, other.id AS linked_to
    FROM details one JOIN details other USING (kind, detail)
    WHERE detail <> '' AND one.id <> other.id),
reachable AS (
    SELECT DISTINCT id AS user_id, id AS reached FROM raw_users WHERE id IS NOT NULL
    UNION SELECT user_id, linked_to FROM reachable JOIN links ON linked_from = reached)
SELECT user_id, min(reached) AS group_id, count(*) AS group_size FROM reachable GROUP BY user_id
