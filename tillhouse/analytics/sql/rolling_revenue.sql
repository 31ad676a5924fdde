-- uses: orders_current
SELECT day AS order_date,
       coalesce(sum(total_amount) FILTER (o.order_date = day), 0)::DECIMAL(23, 2) AS revenue,
       coalesce(sum(total_amount) FILTER (o.order_date > day - 7), 0)::DECIMAL(23, 2) AS revenue_7d,
       coalesce(sum(total_amount) FILTER (o.order_date > day - 28), 0)::DECIMAL(23, 2) AS revenue_28d,
       coalesce(sum(total_amount) FILTER (o.order_date >= date_trunc('month', day)), 0)::DECIMAL(23, 2)
           AS month_to_date,
       count(DISTINCT customer_id) FILTER (o.order_date > day - 28) AS active_customers_28d
FROM (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS day FROM orders_current)
LEFT JOIN orders_current AS o ON o.order_date BETWEEN day - 31 AND day
GROUP BY day
