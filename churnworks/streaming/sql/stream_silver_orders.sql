-- uses: silver_orders
SELECT *,
       CASE WHEN user_id IS NULL THEN 'no_user'
            WHEN creation_date IS NULL THEN 'bad_time'
            WHEN amount IS NULL THEN 'bad_amount'
            WHEN item_count IS NULL THEN 'bad_item_count' END AS problem
FROM silver_orders
