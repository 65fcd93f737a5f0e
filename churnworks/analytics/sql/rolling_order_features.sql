-- uses: typed_orders
WITH dated AS (
    SELECT user_id, creation_date::DATE AS placed_on, coalesce(amount, 0) AS amount
    FROM typed_orders)
SELECT user_id, order_date,
       (sum(amount) FILTER (placed_on = order_date))::BIGINT AS day_amount,
       count(*) FILTER (order_date - placed_on < 30) AS orders_30d,
       (sum(amount) FILTER (order_date - placed_on < 30))::BIGINT AS amount_30d,
       sum(amount)::BIGINT AS amount_to_date,
       (min(order_date - placed_on) FILTER (placed_on < order_date))::INTEGER AS days_since_previous
FROM (SELECT DISTINCT user_id, placed_on AS order_date FROM dated) JOIN dated USING (user_id)
WHERE placed_on <= order_date
GROUP BY user_id, order_date
