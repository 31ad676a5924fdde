SELECT line_item_id, order_id, product_name, quantity, unit_price
FROM line_item_records
WHERE quantity > 0 AND unit_price > 0
