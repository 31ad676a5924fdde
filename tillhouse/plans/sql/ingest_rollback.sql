-- uses: silver_customers, silver_orders, silver_line_items
SELECT entity, record_key, withdrawn_rows, remaining_rows,
       CASE WHEN remaining_rows = 0 THEN 'removed' WHEN newest_left = newest THEN 'kept' ELSE 'restored' END AS outcome,
       newest_left._ingested_at AS _ingested_at, newest_left._source_file AS _source_file
FROM (
    SELECT entity, record_key,
           count(*) FILTER (withdrawn) AS withdrawn_rows, count(*) FILTER (NOT withdrawn) AS remaining_rows,
           max(lineage) AS newest, max(lineage) FILTER (NOT withdrawn) AS newest_left
    FROM (
        SELECT entity, record_key, struct_pack(_ingested_at, _source_file) AS lineage,
               _ingested_at >= TIMESTAMPTZ '2026-02-01 00:00:00+00'
                   AND _ingested_at < TIMESTAMPTZ '2026-02-08 00:00:00+00' AS withdrawn
        FROM (
            SELECT 'customers' AS entity, customer_id AS record_key, _ingested_at, _source_file FROM silver_customers
            UNION ALL SELECT 'orders', order_id, _ingested_at, _source_file FROM silver_orders
            UNION ALL SELECT 'line_items', line_item_id, _ingested_at, _source_file FROM silver_line_items
        )
    )
    GROUP BY entity, record_key
)
WHERE withdrawn_rows > 0
