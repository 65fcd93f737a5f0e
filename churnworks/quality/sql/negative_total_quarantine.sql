-- uses: order_totals
SELECT user_id, total_amount FROM order_totals WHERE total_amount < 0
