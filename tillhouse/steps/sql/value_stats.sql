-- uses: order_facts
SELECT month,
       sum(total_amount)::DECIMAL(23, 2) AS total_revenue,
       ((2 * sum(cents) + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(13, 2) AS avg_order_value,
       min(total_amount)::DECIMAL(13, 2) AS min_order_value,
       max(total_amount)::DECIMAL(13, 2) AS max_order_value,
       floor(0.5 + sqrt((count(*) * sum(cents * cents) - sum(cents) * sum(cents))
                        / nullif(count(*) * (count(*) - 1), 0))) / 100 AS stddev_order_value
FROM order_facts
GROUP BY month
