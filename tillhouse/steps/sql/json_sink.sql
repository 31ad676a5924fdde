-- uses: current_customers
SELECT customer_id, name, email, membership_level, region FROM current_customers
