-- uses: reconcile_order_totals
SELECT * FROM reconcile_order_totals ORDER BY abs(difference) DESC, order_id LIMIT 5
