-- Bronze line items with their price in cents, rounded from its shortest decimal form, and the reason for
-- which cleaning drops them; null for a valid record.
SELECT *,
       try_cast(round(try_cast(unit_price::VARCHAR AS DECIMAL(38, 20)), 2) AS DECIMAL(10, 2)) AS price,
       CASE WHEN _rescued_data IS NOT NULL THEN 'rescued'
            WHEN line_item_id IS NULL OR order_id IS NULL OR product_name IS NULL
                 OR quantity IS NULL OR unit_price IS NULL
                THEN 'missing_field'
            WHEN quantity <= 0 OR unit_price <= 0 THEN 'not_positive'
            WHEN price IS NULL THEN 'out_of_range'
       END AS reason
FROM line_item_records
