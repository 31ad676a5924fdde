-- uses: order_facts
SELECT membership_level,
       count(*) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers,
       (20 * total_orders + unique_customers) // (2 * unique_customers) / 10 AS orders_per_customer,
       (2 * sum(cents) + total_orders) // (2 * total_orders) / 100 AS avg_order_value
FROM order_facts
WHERE has_customer
GROUP BY membership_level
