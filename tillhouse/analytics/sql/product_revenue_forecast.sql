-- uses: line_items_current, order_facts
WITH series AS (
    SELECT product_name, month, sum(line_total)::DOUBLE AS revenue,
           lag(sum(line_total)) OVER (PARTITION BY product_name ORDER BY month)::DOUBLE AS predecessor,
           max(month) OVER (PARTITION BY product_name) AS last_month
    FROM line_items_current
    JOIN order_facts USING (order_id)
    WHERE month < DATE '2026-03-01'
    GROUP BY product_name, month
), trends AS (
    SELECT product_name, last_month,
           avg(revenue) AS base_revenue,
           avg(revenue / nullif(predecessor, 0)) AS growth_factor
    FROM series
    WHERE predecessor IS NOT NULL AND date_diff('month', month, last_month) <= 4
    GROUP BY ALL
)
SELECT product_name, horizon, (last_month + to_months(horizon))::DATE AS month, base_revenue, growth_factor,
       base_revenue * growth_factor ** horizon AS forecast_revenue
FROM trends, (VALUES (1), (2), (3)) AS steps(horizon)
WHERE growth_factor IS NOT NULL
