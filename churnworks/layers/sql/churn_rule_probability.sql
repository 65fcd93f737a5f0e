-- uses: event_totals
WITH buying AS (
    SELECT user_id, count(*) AS order_count, sum(item_count) AS item_total
    FROM raw_orders GROUP BY user_id)
SELECT user_id, order_count, item_total, event_count AS action_count, platform,
       CASE WHEN event_count >= 4 OR country = 'USA' THEN 85
            WHEN platform = 'ios' AND (order_count >= 5 OR item_total >= 10) THEN 85
            WHEN platform = 'android' AND item_total <= 1 THEN 85
            WHEN gender = 0 AND (order_count = 3 OR age_group >= 7) THEN 85
            WHEN gender = 1 AND age_group <= if(order_count = 2, 3, 2) THEN 85
            WHEN regexp_full_match(creation_date, '\d\d-\d\d-\d{4} \d\d:\d\d:\d\d')
                 AND creation_date[7:10] <> '0000'
                 AND try_strptime(creation_date, '%m-%d-%Y %H:%M:%S')::DATE
                     <= DATE '2025-07-01' - 90 THEN 85
            ELSE 25 END AS churn_proba
FROM buying JOIN event_totals USING (user_id) JOIN raw_users ON id = user_id
