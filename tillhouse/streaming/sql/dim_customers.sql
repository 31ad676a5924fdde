-- uses: silver_customers
SELECT *, _ingested_at AS __start_at,
       lead(_ingested_at) OVER (PARTITION BY customer_id ORDER BY _ingested_at) AS __end_at
FROM (
    SELECT DISTINCT ON (customer_id, _ingested_at) *
    FROM silver_customers
    ORDER BY _source_file DESC, name DESC NULLS LAST, email DESC, membership_level DESC, region DESC
)
