SELECT order_id, order_date,
       year(order_date)::INTEGER AS order_year,
       quarter(order_date)::INTEGER AS order_quarter,
       month(order_date)::INTEGER AS order_month,
       (dayofweek(order_date) + 1)::INTEGER AS order_day_of_week
FROM order_records
