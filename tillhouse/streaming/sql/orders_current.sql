-- uses: order_versions
SELECT DISTINCT ON (order_id) * FROM order_versions ORDER BY _ingested_at DESC
