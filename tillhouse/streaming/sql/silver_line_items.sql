-- uses: checked_line_items
SELECT line_item_id, order_id, trim(product_name, ' ') AS product_name, quantity, price AS unit_price,
       (quantity * price::DECIMAL(22, 2))::DECIMAL(22, 2) AS line_total,
       _ingested_at, _source_file
FROM checked_line_items
WHERE reason IS NULL
