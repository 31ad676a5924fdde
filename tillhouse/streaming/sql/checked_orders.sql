-- Bronze orders with their amount in cents, rounded from its shortest decimal form, and the reason for
-- which cleaning drops them; null for a valid record.
SELECT *,
       try_cast(round(try_cast(total_amount::VARCHAR AS DECIMAL(38, 20)), 2) AS DECIMAL(12, 2)) AS amount,
       CASE WHEN _rescued_data IS NOT NULL THEN 'rescued'
            WHEN order_id IS NULL OR customer_id IS NULL OR order_date IS NULL OR total_amount IS NULL OR status IS NULL
                THEN 'missing_field'
            WHEN total_amount <= 0 THEN 'not_positive'
            WHEN amount IS NULL THEN 'out_of_range'
       END AS reason
FROM order_records
