-- uses: silver_customers, dim_customers
SELECT dataset, customer_id,
       if(is_due AND name IS NOT NULL, '', name) AS name, if(is_due AND email IS NOT NULL, '', email) AS email,
       membership_level, region, if(is_due AND _rescued_data IS NOT NULL, '{}', _rescued_data) AS _rescued_data,
       _ingested_at, _source_file
FROM (
    SELECT *, _ingested_at < TIMESTAMPTZ '2025-09-01 00:00:00+00' AND NOT EXISTS (
        FROM (
            SELECT customer_id, _ingested_at FROM customer_records
            UNION ALL SELECT customer_id, _ingested_at FROM order_records
        ) AS seen
        WHERE seen.customer_id = held.customer_id AND seen._ingested_at >= TIMESTAMPTZ '2025-09-01 00:00:00+00'
    ) AS is_due
    FROM (
        SELECT 'bronze_customers' AS dataset, * FROM customer_records
        UNION ALL BY NAME SELECT 'silver_customers' AS dataset, * FROM silver_customers
        UNION ALL BY NAME SELECT 'dim_customers' AS dataset, * FROM dim_customers
    ) AS held
)
