-- uses: complete_months, monthly_revenue_growth
WITH origins AS (
    SELECT origin.month AS origin_month,
           avg(recent.revenue::DOUBLE) AS base,
           avg(recent.revenue::DOUBLE / nullif(prev_revenue, 0)::DOUBLE) AS factor
    FROM complete_months AS origin
    JOIN monthly_revenue_growth AS recent ON date_diff('month', recent.month, origin.month) BETWEEN 0 AND 4
    WHERE prev_revenue IS NOT NULL
    GROUP BY origin.month
)
SELECT origin_month,
       date_diff('month', origin_month, month)::INTEGER AS horizon,
       month AS target_month,
       base * factor ** horizon AS forecast_revenue,
       revenue::DOUBLE AS actual_revenue,
       forecast_revenue / nullif(actual_revenue, 0) AS forecast_ratio
FROM origins
JOIN complete_months ON date_diff('month', origin_month, month) BETWEEN 1 AND 3
WHERE factor IS NOT NULL
