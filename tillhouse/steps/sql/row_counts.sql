SELECT 'customers' AS entity, count(*) AS row_count FROM customer_records
UNION ALL SELECT 'orders', count(*) FROM order_records
UNION ALL SELECT 'line_items', count(*) FROM line_item_records
