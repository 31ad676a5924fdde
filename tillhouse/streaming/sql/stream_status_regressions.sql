-- uses: order_versions
WITH staged AS (
    SELECT *, least(list_position(statuses, status), 5) AS stage
    FROM order_versions, (SELECT ['Pending', 'Processing', 'Shipped', 'Delivered', 'Cancelled', 'Returned'] AS statuses)
    WHERE list_contains(statuses, status)
)
SELECT DISTINCT ON (v.order_id, v._ingested_at)
       v.order_id, v._ingested_at, v.status, v._source_file,
       past.status AS reached_status, past._ingested_at AS reached_at
FROM staged AS v
JOIN staged AS past ON past.order_id = v.order_id AND past._ingested_at < v._ingested_at AND past.stage > v.stage
ORDER BY past.stage DESC, past._ingested_at
