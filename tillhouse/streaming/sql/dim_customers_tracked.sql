-- Versions of one run keep a constant distance between their two row numbers.
-- uses: dim_customers
SELECT customer_id, membership_level, region,
       min(__start_at) AS __start_at,
       CASE WHEN count(__end_at) = count(*) THEN max(__end_at) END AS __end_at,
       count(*) AS version_count
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY customer_id ORDER BY __start_at)
           - row_number() OVER (PARTITION BY customer_id, membership_level, region ORDER BY __start_at) AS run
    FROM dim_customers
)
GROUP BY customer_id, membership_level, region, run
