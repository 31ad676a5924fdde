-- uses: order_facts
SELECT order_date,
       sum(total_amount)::DOUBLE AS total_revenue,
       sum(realized)::DOUBLE AS realized_revenue,
       sum(in_progress)::DOUBLE AS in_progress_revenue,
       sum(at_risk)::DOUBLE AS at_risk_revenue,
       count(*) AS total_orders
FROM order_facts
GROUP BY order_date
