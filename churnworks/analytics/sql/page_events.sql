-- uses: timed_events
SELECT *,
       coalesce(nullif(regexp_replace(regexp_extract(url, '^[^?#]*'),
                                      '^[hH][tT][tT][pP][sS]?://[^/]*', ''), ''), '/') AS page
FROM timed_events
WHERE url IS NOT NULL
