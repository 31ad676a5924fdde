SELECT * FROM (SELECT order_id, customer_id, order_date, total_amount, status FROM order_records)
WHERE COLUMNS(*) IS NOT NULL
