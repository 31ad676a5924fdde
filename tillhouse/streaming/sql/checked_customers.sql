-- Bronze customers with the reason for which cleaning drops them; null for a valid record.
SELECT *,
       CASE WHEN _rescued_data IS NOT NULL THEN 'rescued'
            WHEN customer_id IS NULL OR email IS NULL OR membership_level IS NULL OR region IS NULL THEN 'missing_field'
            WHEN membership_level NOT IN ('Bronze', 'Silver', 'Gold', 'Platinum') THEN 'unknown_level'
       END AS reason
FROM customer_records
