-- uses: line_items_current, orders_current
SELECT line_item_id, order_id, product_name, line_total,
       if(order_id IN (SELECT order_id FROM order_records), 'rejected', 'never_sent') AS cause
FROM line_items_current
ANTI JOIN orders_current USING (order_id)
