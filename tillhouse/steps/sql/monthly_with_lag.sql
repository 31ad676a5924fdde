-- uses: complete_months
SELECT *, lag(revenue) OVER (ORDER BY month) AS prev_revenue FROM complete_months
