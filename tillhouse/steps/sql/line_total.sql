-- uses: silver_line_items
SELECT line_item_id, quantity, unit_price, line_total FROM silver_line_items
