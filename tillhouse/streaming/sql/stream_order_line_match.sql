-- uses: silver_orders, silver_line_items
SELECT order_id, order_seen_at, lines_seen_at, coalesce(lines, 0) AS line_count,
       CASE WHEN order_seen_at IS NULL THEN 'no_order'
            WHEN lines_seen_at IS NULL THEN 'no_lines'
            WHEN lines_seen_at BETWEEN order_seen_at - INTERVAL 36 HOUR AND order_seen_at + INTERVAL 36 HOUR
                THEN 'on_time'
            ELSE 'late'
       END AS match_state
FROM (SELECT order_id, min(_ingested_at) AS order_seen_at FROM silver_orders GROUP BY order_id)
FULL JOIN (
    SELECT order_id, min(_ingested_at) AS lines_seen_at, count(DISTINCT line_item_id) AS lines
    FROM silver_line_items
    GROUP BY order_id
) USING (order_id)
