-- uses: order_facts, silver_orders
WITH deliveries AS (
    SELECT region, month, (delivered_on - order_date)::INTEGER AS days
    FROM order_facts
    JOIN (
        SELECT order_id, make_timestamp(epoch_us(min(_ingested_at)))::DATE AS delivered_on
        FROM silver_orders
        WHERE status = 'Delivered'
        GROUP BY order_id
    ) USING (order_id)
)
SELECT region, month, count(*) AS delivered_orders, avg(days) AS avg_days,
       list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
       list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_days,
       max(days) AS max_days
FROM deliveries
GROUP BY region, month
