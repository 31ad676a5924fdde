-- uses: daily_sales_summary
SELECT date_trunc('month', order_date)::DATE AS month, sum(COLUMNS('_count$'))::BIGINT
FROM daily_sales_summary
GROUP BY ALL
