-- uses: order_facts
SELECT month,
       sum(total_amount)::DOUBLE AS monthly_revenue,
       count(*) AS monthly_orders,
       sum(realized)::DOUBLE AS monthly_realized,
       sum(at_risk)::DOUBLE AS monthly_at_risk,
       sum(in_progress)::DOUBLE AS monthly_in_progress
FROM order_facts
GROUP BY month
