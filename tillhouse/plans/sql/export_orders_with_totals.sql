-- uses: orders_with_totals
SELECT * REPLACE (total_amount::DOUBLE AS total_amount) FROM orders_with_totals
