-- How many lines of each delivered file pass cleaning.
-- uses: parsed_lines
SELECT entity, source_file, landed_at, count(*) AS kept
FROM parsed_lines
WHERE rescued_fields IS NULL AND CASE entity
    WHEN 'customers'
        THEN (customer_id || email || region) IS NOT NULL
         AND membership_level IN ('Bronze', 'Silver', 'Gold', 'Platinum')
    WHEN 'orders'
        THEN (order_id || customer_id || order_date || status) IS NOT NULL
         AND total_amount > 0 AND total_amount < 9999999999.995
    ELSE (line_item_id || order_id || product_name) IS NOT NULL
         AND quantity > 0 AND unit_price > 0 AND unit_price < 99999999.995
END
GROUP BY ALL
