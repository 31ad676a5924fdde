-- uses: current_customers, order_facts
SELECT membership_level, membership_tier_rank, total_customers,
       count(cents) AS total_orders,
       sum(total_amount)::DECIMAL(23, 2) AS total_revenue,
       ((2 * sum(cents) + count(cents)) // (2 * count(cents)) * 0.01)::DECIMAL(13, 2) AS avg_order_value,
       min(total_amount)::DECIMAL(13, 2) AS min_order_value,
       max(total_amount)::DECIMAL(13, 2) AS max_order_value,
       count(*) FILTER (status = 'Delivered') AS delivered_orders,
       count(*) FILTER (status = 'Cancelled') AS cancelled_orders,
       count(*) FILTER (status = 'Returned') AS returned_orders
FROM (SELECT membership_level, membership_tier_rank, count(*) AS total_customers FROM current_customers GROUP BY ALL)
LEFT JOIN order_facts USING (membership_level)
GROUP BY membership_level, membership_tier_rank, total_customers
