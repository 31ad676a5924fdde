-- uses: parsed_lines
SELECT order_id, customer_id, order_date, total_amount, status,
       rescued_fields, _rescued_data, _ingested_at, _source_file
FROM parsed_lines
WHERE entity = 'orders'
