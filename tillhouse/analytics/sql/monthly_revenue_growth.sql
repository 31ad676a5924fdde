-- uses: complete_months
SELECT month, revenue, prev_revenue,
       (revenue - prev_revenue)::DOUBLE / nullif(prev_revenue, 0)::DOUBLE AS growth_rate,
       prev_revenue IS NOT NULL AND date_diff('month', month, max(month) OVER ()) <= 4 AS is_recent
FROM (
    SELECT month, revenue::DECIMAL(23, 2) AS revenue, lag(revenue::DECIMAL(23, 2)) OVER (ORDER BY month) AS prev_revenue
    FROM complete_months
)
