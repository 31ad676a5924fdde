-- uses: orders_current, order_totals
SELECT order_id, customer_id, order_date, computed_total AS total_amount, status
FROM orders_current
LEFT JOIN order_totals USING (order_id)
