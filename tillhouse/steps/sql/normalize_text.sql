SELECT customer_id, trim(name, ' ') AS name, lower(trim(email, ' ')) AS email FROM customer_records
