-- uses: line_items_current, orders_current, current_customers
SELECT line_item_id, order_id, product_name, category, quantity, unit_price, line_total,
       order_date, status, customer_id, membership_level, region,
       line_total::DOUBLE / nullif(sum(line_total) OVER (PARTITION BY order_id), 0)::DOUBLE AS order_share
FROM line_items_current
LEFT JOIN product_catalog USING (product_name)
LEFT JOIN orders_current USING (order_id)
LEFT JOIN current_customers USING (customer_id)
