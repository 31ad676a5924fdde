-- uses: line_items_current
SELECT line_item_id, order_id, product_name, quantity::BIGINT AS quantity, unit_price::DOUBLE AS unit_price
FROM line_items_current
