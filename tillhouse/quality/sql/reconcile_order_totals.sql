-- uses: orders_current, order_totals
SELECT order_id, total_amount, computed_total,
       (total_amount - computed_total)::DECIMAL(33, 2) AS difference,
       total_amount = computed_total AS matches
FROM orders_current
JOIN order_totals USING (order_id)
