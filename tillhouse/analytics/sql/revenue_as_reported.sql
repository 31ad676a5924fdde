-- uses: order_versions
WITH spans AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, total_amount,
           date_trunc('month', make_timestamp(epoch_us(_ingested_at)))::DATE AS opens,
           lead(opens, 1, 'infinity') OVER (PARTITION BY order_id ORDER BY _ingested_at) AS closes
    FROM order_versions
), reports AS (
    SELECT order_month, reported_month,
           count(*) FILTER (opens <= reported_month AND reported_month < closes) AS order_count,
           sum(if(opens <= reported_month AND reported_month < closes, total_amount, 0))::DECIMAL(23, 2) AS revenue
    FROM spans, (SELECT DISTINCT opens AS reported_month FROM spans)
    GROUP BY order_month, reported_month
)
SELECT order_month, reported_month,
       order_count - lag(order_count, 1, 0) OVER in_time AS order_change,
       (revenue - lag(revenue, 1, 0) OVER in_time)::DECIMAL(23, 2) AS revenue_change,
       order_count, revenue
FROM reports
WINDOW in_time AS (PARTITION BY order_month ORDER BY reported_month)
QUALIFY order_change <> 0 OR revenue_change <> 0
