-- uses: orders_before_refresh, orders_current
SELECT order_date,
       count(*) FILTER (NOT is_after) AS orders_before,
       count(*) FILTER (is_after) AS orders_after,
       sum(if(NOT is_after, total_amount, 0))::DECIMAL(23, 2) AS revenue_before,
       sum(if(is_after, total_amount, 0))::DECIMAL(23, 2) AS revenue_after,
       sum(if(NOT is_after AND status = 'Delivered', total_amount, 0))::DECIMAL(23, 2) AS realized_before,
       sum(if(is_after AND status = 'Delivered', total_amount, 0))::DECIMAL(23, 2) AS realized_after
FROM (SELECT false AS is_after, * FROM orders_before_refresh UNION ALL SELECT true, * FROM orders_current)
GROUP BY order_date
HAVING (orders_before, revenue_before, realized_before) <> (orders_after, revenue_after, realized_after)
