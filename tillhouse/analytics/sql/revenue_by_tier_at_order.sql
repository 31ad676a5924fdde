-- uses: order_facts, silver_orders, dim_customers
SELECT month,
       coalesce(d.membership_level, 'Unknown') AS level_at_order,
       o.membership_level AS current_level,
       count(*) AS order_count,
       sum(total_amount)::DECIMAL(23, 2) AS revenue
FROM order_facts AS o
JOIN (SELECT order_id, min(_ingested_at) AS came_in_at FROM silver_orders GROUP BY order_id) USING (order_id)
LEFT JOIN dim_customers AS d
    ON d.customer_id = o.customer_id AND __start_at <= came_in_at AND coalesce(__end_at, 'infinity') > came_in_at
GROUP BY ALL
