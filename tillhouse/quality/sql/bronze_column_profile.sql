WITH profiled AS (
    SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1) AS place
    FROM (VALUES
        ('customer_records', ['customer_id', 'name', 'email', 'membership_level', 'region']),
        ('order_records', ['order_id', 'customer_id', 'order_date', 'total_amount', 'status']),
        ('line_item_records', ['line_item_id', 'order_id', 'product_name', 'quantity', 'unit_price'])
    ) AS tables(table_name, names)
), records(table_name, cells) AS (
    SELECT 'customer_records', [customer_id, name, email, membership_level, region]
    FROM customer_records
    UNION ALL
    SELECT 'order_records', [order_id, customer_id, order_date::VARCHAR, (total_amount + 0.0)::VARCHAR, status]
    FROM order_records
    UNION ALL
    SELECT 'line_item_records', [line_item_id, order_id, product_name, quantity::VARCHAR, (unit_price + 0.0)::VARCHAR]
    FROM line_item_records
), frequencies AS (
    SELECT table_name, column_name, cells[place] AS value, count(cells) AS occurrences
    FROM profiled
    LEFT JOIN records USING (table_name)
    GROUP BY ALL
)
SELECT table_name, column_name,
       sum(occurrences)::BIGINT AS row_count,
       sum(if(value IS NULL, occurrences, 0))::BIGINT AS null_count,
       count(value) AS distinct_count,
       max(if(value IS NULL, 0, occurrences)) AS top_count,
       CASE WHEN column_name NOT IN ('order_date', 'total_amount', 'quantity', 'unit_price')
            THEN max(length(value))::INTEGER END AS max_length
FROM frequencies
GROUP BY table_name, column_name
