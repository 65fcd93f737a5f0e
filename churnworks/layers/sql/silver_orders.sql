-- uses: typed_orders
SELECT amount, order_id, user_id, item_count, creation_date FROM typed_orders
