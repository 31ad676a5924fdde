SELECT DISTINCT customer_id,
       printf('CUST-%05d', try_cast(regexp_extract(customer_id, '(\d+) *$', 1) AS BIGINT)) AS standard_id
FROM customer_records
WHERE customer_id IS NOT NULL
