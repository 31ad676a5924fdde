-- uses: parsed_lines
SELECT line_item_id, order_id, product_name, quantity, unit_price,
       rescued_fields, _rescued_data, _ingested_at, _source_file
FROM parsed_lines
WHERE entity = 'line_items'
