-- uses: complete_months, recent_growth
SELECT month, revenue::DOUBLE AS revenue, 'Actual' AS series_type FROM complete_months
UNION ALL
SELECT (last_month + to_months(k))::DATE, round(avg_revenue * (1 + avg_growth_rate) ** k, 2), 'Forecast'
FROM recent_growth, (VALUES (1), (2), (3)) AS steps(k)
