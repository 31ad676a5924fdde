-- uses: current_customers, sales_line_fact
SELECT membership_level,
       count(quantity) AS total_line_items,
       sum(line_total)::DECIMAL(33, 2) AS total_item_revenue,
       (((200 * sum(unit_price))::HUGEINT + total_line_items) // (2 * total_line_items) * 0.01)::DECIMAL(11, 2)
           AS avg_unit_price,
       (200 * sum(quantity) + total_line_items) // (2 * total_line_items) / 100 AS avg_quantity_per_line
FROM (SELECT DISTINCT membership_level FROM current_customers)
LEFT JOIN sales_line_fact USING (membership_level)
GROUP BY membership_level
