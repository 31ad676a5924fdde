-- uses: order_versions
WITH run_starts AS (
    SELECT order_id, status, _ingested_at
    FROM order_versions
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY _ingested_at)
), moves AS (
    SELECT order_id, lag(status) OVER in_time AS from_status, status AS to_status,
           (epoch_us(_ingested_at) - epoch_us(lag(_ingested_at) OVER in_time)) / 3.6e9 AS hours
    FROM run_starts
    WINDOW in_time AS (PARTITION BY order_id ORDER BY _ingested_at)
)
SELECT from_status, to_status, count(*) AS transition_count, count(DISTINCT order_id) AS order_count,
       avg(hours) AS avg_hours, max(hours) AS max_hours
FROM moves
WHERE from_status IS NOT NULL
GROUP BY ALL
