-- uses: typed_orders
SELECT order_id, user_id, unnest(generate_series(1, item_count))::INTEGER AS unit_no,
       (sign(amount) * ((2 * abs(amount::BIGINT) + item_count) // (2 * item_count::BIGINT)))::INTEGER
           AS unit_price
FROM typed_orders
WHERE item_count >= 1
