-- uses: orders_current
SELECT status,
       CASE WHEN age <= 7 THEN 'week' WHEN age <= 30 THEN 'month' WHEN age <= 90 THEN 'quarter' ELSE 'older' END
           AS age_band,
       count(*) AS order_count,
       sum(total_amount)::DECIMAL(23, 2) AS revenue,
       min(order_date) AS oldest_order_date
FROM (SELECT *, DATE '2026-03-09' - order_date AS age FROM orders_current)
WHERE status IN ('Pending', 'Processing', 'Shipped')
GROUP BY ALL
