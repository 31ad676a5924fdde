-- uses: bronze_line_items
SELECT line_item_id, order_id, product_name, quantity, unit_price FROM bronze_line_items
