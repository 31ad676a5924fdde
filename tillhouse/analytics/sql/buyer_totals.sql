-- Each buyer's last order date, number of orders and revenue.
-- uses: orders_current
SELECT customer_id,
       max(order_date) AS last_order_date,
       count(*) AS order_count,
       sum(total_amount)::DECIMAL(23, 2) AS revenue
FROM orders_current
GROUP BY customer_id
