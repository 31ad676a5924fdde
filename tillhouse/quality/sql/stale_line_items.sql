-- uses: line_items_current, orders_current
WITH issued AS (
    SELECT *, max(_ingested_at) OVER (PARTITION BY order_id) AS reissued_at FROM line_items_current
)
SELECT line_item_id, order_id, line_total, l._ingested_at, reissued_at,
       total_amount = sum(if(l._ingested_at = reissued_at, line_total, 0)) OVER (PARTITION BY order_id)
           AS total_excludes_stale
FROM issued AS l
LEFT JOIN orders_current USING (order_id)
QUALIFY l._ingested_at < reissued_at
