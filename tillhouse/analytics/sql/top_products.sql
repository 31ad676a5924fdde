-- uses: line_items_current
SELECT product_name,
       sum(quantity)::BIGINT AS total_quantity,
       sum(line_total)::DOUBLE AS total_revenue,
       count(DISTINCT order_id) AS order_count
FROM line_items_current
GROUP BY ALL
ORDER BY sum(line_total) DESC, product_name
LIMIT 10
