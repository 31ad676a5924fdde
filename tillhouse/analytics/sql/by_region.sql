-- uses: current_customers
SELECT region, count(*) AS customer_count FROM current_customers GROUP BY ALL
