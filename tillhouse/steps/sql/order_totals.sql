-- uses: line_items_current
SELECT order_id, count(*) AS line_count, sum(line_total)::DECIMAL(33, 2) AS computed_total
FROM line_items_current
GROUP BY ALL
