-- uses: point_in_time_features
WITH compared AS (
    SELECT *, snapshot_date = '2025-03-01' AS is_base
    FROM point_in_time_features WHERE snapshot_date IN ('2025-03-01', '2025-06-01')),
names AS (
    SELECT unnest(['age_group', 'canal', 'country', 'gender', 'order_count', 'total_amount',
                   'total_item', 'platform', 'event_count', 'session_count', 'days_since_creation',
                   'days_since_last_activity', 'days_last_event']) AS feature),
cells AS (
    SELECT feature, is_base, to_json(compared) ->> feature AS text,
           CASE WHEN feature NOT IN ('canal', 'country', 'platform') THEN text::BIGINT END AS number
    FROM compared, names),
cuts AS (
    SELECT DISTINCT feature, sorted[(len(sorted) * tenth + 9) // 10] AS cut
    FROM (SELECT feature, list(number ORDER BY number) AS sorted
          FROM cells WHERE is_base AND number IS NOT NULL GROUP BY feature),
         range(1, 10) tenths(tenth)),
bins AS (
    SELECT feature,
           if(number IS NULL, text,
              (SELECT count(*) FROM cuts
               WHERE cuts.feature = cells.feature AND cut < number)::VARCHAR) AS bin,
           count(*) FILTER (is_base) AS base_rows, count(*) FILTER (NOT is_base) AS current_rows
    FROM cells
    GROUP BY feature, bin),
shares AS (
    SELECT *, greatest(base_rows / sum(base_rows) OVER same, 0.0001) AS b,
           greatest(current_rows / sum(current_rows) OVER same, 0.0001) AS c
    FROM bins
    WINDOW same AS (PARTITION BY feature))
SELECT feature, count(b)::INTEGER AS bin_count,
       CASE WHEN sum(base_rows) > 0 AND sum(current_rows) > 0
            THEN sum((c - b) * ln(c / b)) END AS psi
FROM names LEFT JOIN shares USING (feature)
GROUP BY feature
