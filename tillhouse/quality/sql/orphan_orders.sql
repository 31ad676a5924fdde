-- uses: order_facts
SELECT order_id, customer_id, order_date, total_amount,
       if(customer_id IN (SELECT customer_id FROM customer_records), 'rejected', 'never_sent') AS cause
FROM order_facts
WHERE NOT has_customer
