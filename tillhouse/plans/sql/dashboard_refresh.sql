-- uses: kpi_summary, daily_trend, monthly_breakdown, by_status, membership_data
-- uses: top_products, by_region, order_tiers, revenue_forecast
SELECT dataset, row_count, round(total, 2) AS revenue_total
FROM (
    SELECT 'kpi_summary', count(*), sum(total_revenue) FROM kpi_summary
    UNION ALL SELECT 'daily_trend', count(*), sum(total_revenue) FROM daily_trend
    UNION ALL SELECT 'monthly_breakdown', count(*), sum(monthly_revenue) FROM monthly_breakdown
    UNION ALL SELECT 'by_status', count(*), sum(revenue) FROM by_status
    UNION ALL SELECT 'membership_data', count(*), sum(total_revenue) FROM membership_data
    UNION ALL SELECT 'top_products', count(*), sum(total_revenue) FROM top_products
    UNION ALL SELECT 'by_region', count(*), NULL FROM by_region
    UNION ALL SELECT 'order_tiers', count(*), sum(revenue) FROM order_tiers
    UNION ALL SELECT 'revenue_forecast', count(*), sum(revenue) FROM revenue_forecast
) AS datasets(dataset, row_count, total)
