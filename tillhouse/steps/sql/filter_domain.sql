SELECT customer_id, name, email, membership_level, region
FROM customer_records
WHERE membership_level IN ('Bronze', 'Silver', 'Gold', 'Platinum')
