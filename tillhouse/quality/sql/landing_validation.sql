-- uses: parsed_lines
WITH keyed AS (
    SELECT entity, record,
           CASE entity WHEN 'customers' THEN customer_id WHEN 'orders' THEN order_id ELSE line_item_id END
               AS record_key,
           CASE entity
               WHEN 'orders' THEN customer_id IN (SELECT customer_id FROM parsed_lines WHERE entity = 'customers')
               ELSE order_id IN (SELECT order_id FROM parsed_lines WHERE entity = 'orders')
           END AS has_parent
    FROM parsed_lines
)
SELECT entities.entity,
       count(record) AS record_count,
       count(keyed.entity) - count(record) AS unreadable_count,
       count(DISTINCT record_key) AS distinct_keys,
       CASE WHEN entities.entity <> 'customers' THEN count(record) FILTER (has_parent IS NOT TRUE) END AS orphan_count
FROM unnest(['customers', 'orders', 'line_items']) AS entities(entity)
LEFT JOIN keyed ON keyed.entity = entities.entity
GROUP BY entities.entity
