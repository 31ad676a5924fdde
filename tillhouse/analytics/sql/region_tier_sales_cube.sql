-- uses: order_facts
SELECT quarter, region, membership_level,
       count(*) AS order_count,
       count(DISTINCT customer_id) AS customer_count,
       sum(total_amount)::DECIMAL(23, 2) AS total_revenue,
       sum(realized)::DECIMAL(23, 2) AS realized_revenue
FROM order_facts
GROUP BY CUBE (quarter, region, membership_level)
HAVING count(*) > 0
