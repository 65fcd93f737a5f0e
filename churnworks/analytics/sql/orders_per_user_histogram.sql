WITH customers AS (
    SELECT (SELECT count(*) FROM raw_orders WHERE user_id = customer) AS orders
    FROM (SELECT DISTINCT id AS customer FROM raw_users WHERE id IS NOT NULL)),
bins AS (
    SELECT unnest(range(1, 31))::INTEGER AS bin_no, low, high
    FROM (SELECT min(orders) AS low, max(orders) AS high FROM customers HAVING count(*) > 0))
SELECT bin_no, low + (bin_no - 1) * (high - low) / 30 AS lower_edge,
       low + bin_no * (high - low) / 30 AS upper_edge,
       (SELECT count(*) FROM customers
        WHERE bin_no = if(high = low, 1, least(30 * (orders - low) // (high - low) + 1, 30)))
           AS user_count
FROM bins
