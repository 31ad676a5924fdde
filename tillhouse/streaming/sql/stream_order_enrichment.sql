-- uses: silver_orders, dim_customers
SELECT order_id, o.customer_id, total_amount, status, o._ingested_at,
       membership_level, region, __start_at AS version_start
FROM silver_orders AS o
LEFT JOIN dim_customers AS d
    ON d.customer_id = o.customer_id
   AND __start_at <= o._ingested_at
   AND coalesce(__end_at, 'infinity') > o._ingested_at
