SELECT status, count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS buyer_count
FROM order_records
GROUP BY status
