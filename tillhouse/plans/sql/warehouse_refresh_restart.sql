-- uses: bronze_orders
WITH valid AS (
    SELECT * REPLACE (round(total_amount::VARCHAR::DECIMAL(38, 20), 2) AS total_amount)
    FROM bronze_orders
    WHERE rescued_fields IS NULL AND (order_id || customer_id || order_date || status) IS NOT NULL
      AND total_amount > 0 AND total_amount < 9999999999.995
), layers AS (
    SELECT order_date, 'bronze' AS layer, 0 AS amount FROM bronze_orders
    UNION ALL
    SELECT order_date, 'silver', 0 FROM valid
    UNION ALL (
        SELECT DISTINCT ON (order_id) order_date, 'gold', total_amount
        FROM valid
        ORDER BY _ingested_at DESC, _source_file DESC, customer_id DESC, order_date DESC, total_amount DESC
    )
)
SELECT order_date,
       count(*) FILTER (layer = 'bronze') AS bronze_rows,
       count(*) FILTER (layer = 'silver') AS silver_rows,
       count(*) FILTER (layer = 'gold') AS total_orders,
       sum(amount)::DECIMAL(23, 2) AS total_revenue
FROM layers
GROUP BY order_date
