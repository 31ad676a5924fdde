-- The current orders as they stood at the previous refresh.
-- uses: order_versions
SELECT DISTINCT ON (order_id) *
FROM order_versions
WHERE _ingested_at < TIMESTAMPTZ '2026-02-01 00:00:00+00'
ORDER BY _ingested_at DESC
