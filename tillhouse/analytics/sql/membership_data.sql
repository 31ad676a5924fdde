-- uses: membership_metrics
SELECT membership_level, total_customers, total_orders, orders_per_customer,
       total_revenue::DOUBLE AS total_revenue,
       avg_ltv_per_customer::DOUBLE AS avg_ltv_per_customer,
       cancellation_rate_pct::DOUBLE AS cancellation_rate_pct,
       avg_items_per_order
FROM membership_metrics
