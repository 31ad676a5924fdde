-- uses: checked_orders
SELECT order_id, customer_id, order_date, amount AS total_amount, status,
       year(order_date)::INTEGER AS order_year,
       quarter(order_date)::INTEGER AS order_quarter,
       month(order_date)::INTEGER AS order_month,
       (dayofweek(order_date) + 1)::INTEGER AS order_day_of_week,
       CASE WHEN amount < 50 THEN 'micro'
            WHEN amount < 250 THEN 'small'
            WHEN amount < 1000 THEN 'medium'
            ELSE 'large'
       END AS order_value_tier,
       _ingested_at, _source_file
FROM checked_orders
WHERE reason IS NULL
