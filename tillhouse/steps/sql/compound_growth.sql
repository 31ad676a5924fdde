-- uses: recent_growth
SELECT step::INTEGER AS horizon,
       (last_month + to_months(horizon))::DATE AS month,
       avg_revenue * (1 + avg_growth_rate) ** horizon AS forecast_revenue
FROM recent_growth, generate_series(1, 12) AS steps(step)
