-- uses: silver_orders
WITH first_entries AS (
    SELECT lower(trim(campaign, ' ')) AS name, user_id, contacted, sent_at
    FROM campaign_contacts
    WHERE contacted IS NOT NULL AND user_id IN (SELECT id FROM raw_users)
    QUALIFY row_number() OVER (PARTITION BY name, user_id ORDER BY sent_at, contacted) = 1),
outcomes AS (
    SELECT name, contacted, NOT EXISTS (
        FROM silver_orders o
        WHERE o.user_id = e.user_id AND o.creation_date > sent_at
          AND o.creation_date <= sent_at + INTERVAL 30 DAY) AS lapsed
    FROM first_entries e
    WHERE sent_at + INTERVAL 30 DAY <= TIMESTAMP '2025-07-01'),
rates AS (
    SELECT name, contacted, count(*) AS users, avg(lapsed::INTEGER) AS rate,
           1.959963984540054::DOUBLE AS z, (users * rate + z * z / 2) / (users + z * z) AS centre,
           z * sqrt(users * rate * (1 - rate) + z * z / 4) / (users + z * z) AS half_width,
           rate - centre + half_width AS below, centre + half_width - rate AS above
    FROM outcomes GROUP BY name, contacted)
SELECT name AS campaign, coalesce(c.users, 0) AS contacted_users,
       coalesce(h.users, 0) AS holdout_users, c.rate AS contacted_lapse_rate,
       h.rate AS holdout_lapse_rate, h.rate - c.rate AS lapse_reduction,
       lapse_reduction - sqrt(h.below ** 2 + c.above ** 2) AS reduction_low,
       lapse_reduction + sqrt(h.above ** 2 + c.below ** 2) AS reduction_high,
       lapse_reduction * c.users AS customers_kept
FROM (FROM rates WHERE contacted) c FULL JOIN (FROM rates WHERE NOT contacted) h USING (name)
