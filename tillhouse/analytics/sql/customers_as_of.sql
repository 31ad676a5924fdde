-- uses: dim_customers, current_customers
SELECT customer_id, past.name, past.email, past.membership_level, past.region, past.__start_at AS valid_from,
       present.membership_level AS current_level
FROM dim_customers AS past
JOIN current_customers AS present USING (customer_id)
WHERE past.__start_at <= TIMESTAMPTZ '2025-09-01 00:00:00+00'
  AND coalesce(past.__end_at, 'infinity') > TIMESTAMPTZ '2025-09-01 00:00:00+00'
