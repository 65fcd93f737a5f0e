-- uses: typed_orders
SELECT user_id, count(*) AS order_count, sum(amount)::BIGINT AS total_amount,
       sum(item_count)::BIGINT AS total_item, max(creation_date) AS last_transaction
FROM typed_orders
GROUP BY user_id
