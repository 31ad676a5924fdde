-- The bronze records of all three entities with their key, their lineage and the outcome of cleaning.
-- uses: checked_customers, checked_orders, checked_line_items
SELECT 'customers' AS entity, customer_id AS record_key, reason, _ingested_at, _source_file, _file_modified_at
FROM checked_customers
UNION ALL
SELECT 'orders', order_id, reason, _ingested_at, _source_file, _file_modified_at FROM checked_orders
UNION ALL
SELECT 'line_items', line_item_id, reason, _ingested_at, _source_file, _file_modified_at FROM checked_line_items
