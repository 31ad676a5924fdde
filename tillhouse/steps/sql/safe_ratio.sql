-- uses: order_facts
SELECT customer_id,
       (2000 * delivered + placed) // (2 * placed) / 10 AS delivery_rate_pct,
       (2 * delivered_cents + delivered) // nullif(2 * delivered, 0) / 100 AS avg_delivered_value
FROM (
    SELECT customer_id,
           count(*) AS placed,
           count(*) FILTER (status = 'Delivered') AS delivered,
           sum(cents) FILTER (status = 'Delivered') AS delivered_cents
    FROM order_facts
    GROUP BY customer_id
)
