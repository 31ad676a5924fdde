-- uses: dim_customers
SELECT * EXCLUDE (__end_at) FROM dim_customers WHERE __end_at IS NULL
