-- uses: silver_orders
SELECT order_id, total_amount, order_value_tier FROM silver_orders
