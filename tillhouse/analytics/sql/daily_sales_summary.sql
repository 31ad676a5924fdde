-- uses: order_facts
SELECT order_date,
       count(*) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers,
       sum(total_amount)::DECIMAL(23, 2) AS total_revenue,
       ((2 * sum(cents) + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(13, 2) AS avg_order_value,
       min(total_amount)::DECIMAL(13, 2) AS min_order_value,
       max(total_amount)::DECIMAL(13, 2) AS max_order_value,
       floor(0.5 + sqrt((count(*) * sum(cents * cents) - sum(cents) * sum(cents))
                        / nullif(count(*) * (count(*) - 1), 0))) / 100 AS stddev_order_value,
       count(*) FILTER (status = 'Delivered') AS delivered_count,
       count(*) FILTER (status = 'Shipped') AS shipped_count,
       count(*) FILTER (status = 'Processing') AS processing_count,
       count(*) FILTER (status = 'Pending') AS pending_count,
       count(*) FILTER (status = 'Cancelled') AS cancelled_count,
       count(*) FILTER (status = 'Returned') AS returned_count,
       sum(realized)::DECIMAL(23, 2) AS realized_revenue,
       sum(at_risk)::DECIMAL(23, 2) AS at_risk_revenue,
       sum(in_progress)::DECIMAL(23, 2) AS in_progress_revenue
FROM order_facts
GROUP BY order_date
