-- Every delivered line of the three feeds. `record` is the line if it is a JSON object, otherwise null.
SELECT *,
       trim(json_line, ' ') = '' AS is_blank,
       CASE WHEN json_valid(json_line) AND starts_with(ltrim(json_line, ' ' || chr(9)), '{')
            THEN json_line END AS record
FROM (
    SELECT 'customers' AS entity, ['customer_id', 'name', 'email', 'membership_level', 'region'] AS declared, *
    FROM landing_customers
    UNION ALL
    SELECT 'orders', ['order_id', 'customer_id', 'order_date', 'total_amount', 'status'], *
    FROM landing_orders
    UNION ALL
    SELECT 'line_items', ['line_item_id', 'order_id', 'product_name', 'quantity', 'unit_price'], *
    FROM landing_line_items
)
