-- uses: checked_customers
SELECT customer_id, trim(name, ' ') AS name, lower(trim(email, ' ')) AS email, membership_level, region,
       list_position(['Bronze', 'Silver', 'Gold', 'Platinum'], membership_level) AS membership_tier_rank,
       _ingested_at, _source_file
FROM checked_customers
WHERE reason IS NULL
