-- uses: order_facts
WITH cohorts AS (
    SELECT customer_id, min(month) AS cohort_month, count(*) OVER (PARTITION BY min(month)) AS cohort_size
    FROM order_facts
    GROUP BY customer_id
)
SELECT cohort_month,
       date_diff('month', cohort_month, month)::INTEGER AS months_since,
       cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention,
       sum(total_amount)::DECIMAL(23, 2) AS revenue,
       (sum(sum(total_amount)) OVER (PARTITION BY cohort_month ORDER BY month))::DOUBLE / cohort_size
           AS cumulative_value
FROM order_facts
JOIN cohorts USING (customer_id)
GROUP BY cohort_month, month, cohort_size
