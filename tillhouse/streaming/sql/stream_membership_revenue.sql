-- uses: current_customers, orders_current
SELECT membership_level, region,
       count(DISTINCT customer_id) AS total_customers,
       count(order_id) AS total_orders,
       coalesce(sum(total_amount), 0)::DECIMAL(23, 2) AS total_revenue
FROM current_customers
LEFT JOIN orders_current USING (customer_id)
GROUP BY ALL
