-- uses: orders_current, orders_before_refresh
SELECT n.order_id,
       if(o.order_id IS NULL, 'insert', 'update') AS change_type,
       o.customer_id AS old_customer_id, n.customer_id AS new_customer_id,
       o.order_date AS old_order_date, n.order_date AS new_order_date,
       o.total_amount AS old_total_amount, n.total_amount AS new_total_amount,
       o.status AS old_status, n.status AS new_status
FROM orders_current AS n
LEFT JOIN orders_before_refresh AS o ON o.order_id = n.order_id
WHERE (o.customer_id, o.order_date, o.total_amount, o.status)
      IS DISTINCT FROM (n.customer_id, n.order_date, n.total_amount, n.status)
