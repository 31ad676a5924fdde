-- uses: buyer_totals
SELECT * FROM buyer_totals
