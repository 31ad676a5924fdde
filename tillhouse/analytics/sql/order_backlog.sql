-- uses: order_versions
WITH spans AS (
    SELECT status AS held, total_amount,
           make_timestamp(epoch_us(_ingested_at))::DATE AS opens,
           lead(opens, 1, 'infinity') OVER (PARTITION BY order_id ORDER BY _ingested_at) AS closes
    FROM order_versions
), levels AS (
    SELECT day, status, count(held) AS order_count, coalesce(sum(total_amount), 0)::DECIMAL(23, 2) AS revenue
    FROM (SELECT unnest(generate_series(min(opens), max(opens), INTERVAL 1 DAY))::DATE AS day FROM spans)
    JOIN unnest(['Pending', 'Processing', 'Shipped']) AS statuses(status) ON true
    LEFT JOIN spans ON held = status AND opens <= day AND day < closes
    GROUP BY day, status
)
SELECT day, status,
       order_count - lag(order_count, 1, 0) OVER in_time AS order_change,
       (revenue - lag(revenue, 1, 0) OVER in_time)::DECIMAL(23, 2) AS revenue_change,
       order_count, revenue
FROM levels
WINDOW in_time AS (PARTITION BY status ORDER BY day)
