-- uses: orders_current
SELECT status, count(*) AS order_count, sum(total_amount)::DOUBLE AS revenue FROM orders_current GROUP BY ALL
