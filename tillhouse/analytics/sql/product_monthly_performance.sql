-- uses: line_items_current, order_facts
SELECT product_name, month, category,
       count(DISTINCT order_id) AS order_count,
       sum(quantity)::BIGINT AS total_quantity,
       sum(line_total)::DECIMAL(33, 2) AS total_revenue,
       sum(if(status IN ('Cancelled', 'Returned'), line_total, 0))::DECIMAL(33, 2) AS at_risk_revenue,
       sum(quantity * list_price::DECIMAL(22, 2) - line_total)::DECIMAL(33, 2) AS discount_total
FROM line_items_current
JOIN order_facts USING (order_id)
LEFT JOIN product_catalog USING (product_name)
GROUP BY ALL
