-- uses: checked_orders, orders_current
SELECT order_id, s.customer_id, s.order_date, s.amount AS total_amount, s.status, s._file_modified_at,
       (s.customer_id, s.order_date, s.amount, s.status) <> (c.customer_id, c.order_date, c.total_amount, c.status)
           AS differs_from_current
FROM (
    SELECT DISTINCT ON (order_id) *
    FROM checked_orders
    WHERE reason IS NULL
    ORDER BY _file_modified_at DESC, _ingested_at DESC, _source_file DESC,
             customer_id DESC, order_date DESC, amount DESC, status DESC
) AS s
JOIN orders_current AS c USING (order_id)
