-- uses: orders_current
SELECT date_trunc('month', order_date)::DATE AS month, sum(total_amount)::DECIMAL(33, 2) AS revenue
FROM orders_current
WHERE order_date < DATE '2026-03-01'
GROUP BY ALL
