-- uses: monthly_revenue_growth
SELECT avg(growth_rate) AS avg_growth_rate, max(month) AS last_month, sum(revenue)::DOUBLE / count(*) AS avg_revenue
FROM monthly_revenue_growth
WHERE is_recent
