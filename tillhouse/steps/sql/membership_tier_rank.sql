SELECT customer_id, membership_level,
       coalesce(list_position(['Bronze', 'Silver', 'Gold', 'Platinum'], membership_level), 0) AS membership_tier_rank
FROM customer_records
