-- uses: typed_orders
SELECT amount, order_id, user_id, item_count, creation_date,
       min(landed_at) OVER (PARTITION BY order_id) AS first_landed_at, landed_at AS last_landed_at
FROM typed_orders
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY landed_at DESC, amount DESC, user_id DESC, item_count DESC, creation_date DESC) = 1
