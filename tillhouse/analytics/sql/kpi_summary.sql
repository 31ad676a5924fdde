-- uses: order_facts
SELECT sum(total_amount)::DOUBLE AS total_revenue,
       count(*) AS total_orders,
       count(DISTINCT customer_id) AS active_customers,
       (2 * sum(cents) + count(*)) // nullif(2 * count(*), 0) / 100 AS avg_order_value,
       ((2000 * count(*) FILTER (status = 'Cancelled') + count(*)) // nullif(2 * count(*), 0) * 0.1)::DECIMAL(17, 1)
           AS cancellation_rate_pct,
       sum(realized)::DOUBLE AS realized_revenue,
       sum(at_risk)::DOUBLE AS at_risk_revenue
FROM order_facts
