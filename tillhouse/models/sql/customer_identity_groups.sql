-- uses: silver_customers
WITH RECURSIVE links AS (
    SELECT DISTINCT a.customer_id, b.customer_id AS other
    FROM silver_customers AS a
    JOIN silver_customers AS b ON a.email = b.email AND contains(a.email, '@')
), reached(customer_id, origin) AS (
    SELECT customer_id, customer_id FROM silver_customers
    UNION
    SELECT other, origin FROM reached JOIN links USING (customer_id) WHERE other > origin
)
SELECT customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY customer_id
