-- uses: daily_sales_summary
SELECT order_date, total_orders, total_revenue, realized_revenue, at_risk_revenue, in_progress_revenue
FROM daily_sales_summary
