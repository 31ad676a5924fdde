-- uses: line_items_current, order_facts
SELECT region, quarter,
       (row_number() OVER (PARTITION BY region, quarter ORDER BY sum(line_total) DESC, product_name))::INTEGER
           AS product_rank,
       product_name,
       sum(quantity)::BIGINT AS total_quantity,
       sum(line_total)::DECIMAL(33, 2) AS total_revenue,
       sum(line_total)::DOUBLE / nullif(sum(sum(line_total)) OVER (PARTITION BY region, quarter), 0)::DOUBLE
           AS revenue_share
FROM line_items_current
JOIN order_facts USING (order_id)
WHERE has_customer
GROUP BY region, quarter, product_name
QUALIFY product_rank <= 10
