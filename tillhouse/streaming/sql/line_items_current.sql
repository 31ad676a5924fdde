-- uses: silver_line_items
SELECT DISTINCT ON (line_item_id) *
FROM silver_line_items
ORDER BY _ingested_at DESC, _source_file DESC, order_id DESC, product_name DESC, quantity DESC, unit_price DESC
