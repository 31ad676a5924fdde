-- uses: order_facts
SELECT month,
       sum(realized)::DECIMAL(23, 2) AS realized_revenue,
       sum(at_risk)::DECIMAL(23, 2) AS at_risk_revenue,
       sum(in_progress)::DECIMAL(23, 2) AS in_progress_revenue
FROM order_facts
GROUP BY month
