-- uses: tier_order_metrics, tier_item_metrics
SELECT membership_level, membership_tier_rank, total_customers, total_orders,
       (20 * total_orders + total_customers) // (2 * total_customers) / 10 AS orders_per_customer,
       total_revenue, avg_order_value, min_order_value, max_order_value,
       (((200 * total_revenue)::HUGEINT + total_customers) // (2 * total_customers) * 0.01)::DECIMAL(24, 2)
           AS avg_ltv_per_customer,
       delivered_orders, cancelled_orders, returned_orders,
       ((2000 * cancelled_orders + total_orders) // nullif(2 * total_orders, 0) * 0.1)::DECIMAL(26, 1)
           AS cancellation_rate_pct,
       total_line_items,
       (20 * total_line_items + total_orders) // nullif(2 * total_orders, 0) / 10 AS avg_items_per_order,
       avg_unit_price, avg_quantity_per_line
FROM tier_order_metrics
JOIN tier_item_metrics USING (membership_level)
