-- uses: sales_line_fact
WITH products AS (
    SELECT (date_trunc('month', order_date) + to_months(age))::DATE AS month,
           coalesce(category, 'Unknown') AS category,
           product_name,
           sum(quantity) FILTER (age = 0) AS units,
           sum(quantity) FILTER (age = 1) AS old_units,
           sum(line_total) FILTER (age = 0) AS sold,
           sum(line_total) FILTER (age = 1) AS old_sold
    FROM sales_line_fact, (VALUES (0), (1)) AS ages(age)
    GROUP BY 1, 2, 3
)
SELECT month, category,
       coalesce(sum(old_sold), 0)::DECIMAL(23, 2) AS prev_revenue,
       coalesce(sum(at_old_price - old_sold), 0)::DECIMAL(23, 2) AS volume_effect,
       coalesce(sum(sold - at_old_price), 0)::DECIMAL(23, 2) AS price_effect,
       sum(if(old_sold IS NULL, sold, 0))::DECIMAL(23, 2) AS gained_revenue,
       sum(if(sold IS NULL, -old_sold, 0))::DECIMAL(23, 2) AS lost_revenue,
       coalesce(sum(sold), 0)::DECIMAL(23, 2) AS revenue
FROM (SELECT *, ((200 * old_sold)::HUGEINT * units + old_units) // (2 * old_units) * 0.01 AS at_old_price FROM products)
WHERE month < DATE '2026-03-01' AND month > (SELECT min(month) FROM products)
GROUP BY month, category
