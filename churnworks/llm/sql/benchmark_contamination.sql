WITH worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)),
places AS (SELECT *, unnest(range(1, len(words) + 1)) AS place FROM worded),
windows AS (
    SELECT id AS item_id, least(len(words), 10) AS size, words[place:place + size - 1] AS passage
    FROM places WHERE is_item AND place + size - 1 <= len(words)),
occurrences AS (
    SELECT id, item_id, unnest(range(place, place + size)) AS word_no
    FROM (SELECT id, place, size, words[place:place + size - 1] AS passage
          FROM places, (SELECT DISTINCT size FROM windows) WHERE NOT is_item)
    JOIN windows USING (size, passage)),
hits AS (
    SELECT id, count(DISTINCT word_no) AS hit_words,
           list_sort(list(DISTINCT item_id::VARCHAR) FILTER (item_id IS NOT NULL)) AS items
    FROM occurrences GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE NOT is_item
