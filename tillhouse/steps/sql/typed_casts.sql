-- uses: checked_orders
SELECT order_id, total_amount, amount AS exact_amount, amount::DOUBLE AS rounded_amount,
       try_cast(trunc(amount) AS INTEGER) AS whole_amount, amount::VARCHAR AS amount_text,
       order_date::VARCHAR AS date_text, date_trunc('month', order_date)::DATE AS month
FROM checked_orders
