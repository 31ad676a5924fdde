-- uses: dim_customers
WITH spans AS (
    SELECT membership_level AS level,
           date_trunc('month', make_timestamp(epoch_us(__start_at))) AS opens,
           date_trunc('month', make_timestamp(epoch_us(__end_at))) AS closes,
           min(opens) OVER (PARTITION BY customer_id) AS joined
    FROM dim_customers
), counts AS (
    SELECT month::DATE AS month, membership_level,
           count(level) AS customer_count,
           count(*) FILTER (joined = months.month) AS new_customers
    FROM (SELECT unnest(generate_series(min(opens), max(opens), INTERVAL 1 MONTH)) AS month FROM spans) AS months
    JOIN unnest(['Bronze', 'Silver', 'Gold', 'Platinum']) AS levels(membership_level) ON true
    LEFT JOIN spans ON level = membership_level AND opens <= month AND coalesce(closes, 'infinity') > month
    GROUP BY months.month, membership_level
)
SELECT *, customer_count - lag(customer_count, 1, 0) OVER (PARTITION BY membership_level ORDER BY month) AS net_change
FROM counts
