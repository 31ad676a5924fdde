-- Current orders with their month, their amount in cents and by bucket, and their buyer's region and level.
-- For whole numbers, (2 * a + n) // (2 * n) is a / n rounded half-up, which is how means of `cents` are taken.
-- uses: orders_current, current_customers
SELECT o.*,
       date_trunc('month', order_date)::DATE AS month,
       date_trunc('quarter', order_date)::DATE AS quarter,
       (total_amount * 100)::HUGEINT AS cents,
       if(status = 'Delivered', total_amount, 0) AS realized,
       if(status IN ('Cancelled', 'Returned'), total_amount, 0) AS at_risk,
       if(status IN ('Pending', 'Processing', 'Shipped'), total_amount, 0) AS in_progress,
       c.customer_id IS NOT NULL AS has_customer,
       coalesce(c.region, 'Unknown') AS region,
       coalesce(c.membership_level, 'Unknown') AS membership_level
FROM orders_current AS o
LEFT JOIN current_customers AS c ON c.customer_id = o.customer_id
