-- uses: current_customers, orders_current, sales_line_fact
SELECT customer_id, membership_level,
       count(order_id) AS order_count,
       coalesce(sum(total_amount), 0)::DECIMAL(23, 2) AS lifetime_value,
       coalesce(sum(total_amount) FILTER (status = 'Delivered'), 0)::DECIMAL(23, 2) AS realized_value,
       coalesce(any_value(products), 0) AS distinct_products,
       min(order_date) AS first_order_date,
       max(order_date) AS last_order_date,
       rank() OVER (PARTITION BY membership_level ORDER BY lifetime_value DESC) AS rank_in_level
FROM current_customers
LEFT JOIN orders_current USING (customer_id)
LEFT JOIN (
    SELECT customer_id, count(DISTINCT product_name) AS products FROM sales_line_fact GROUP BY ALL
) USING (customer_id)
GROUP BY customer_id, membership_level
