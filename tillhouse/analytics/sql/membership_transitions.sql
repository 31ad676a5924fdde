-- uses: dim_customers
SELECT date_trunc('month', make_timestamp(epoch_us(later.__start_at)))::DATE AS month,
       earlier.membership_level AS from_level,
       later.membership_level AS to_level,
       if(later.membership_tier_rank > earlier.membership_tier_rank, 'upgrade', 'downgrade') AS direction,
       count(*) AS change_count,
       count(DISTINCT later.customer_id) AS customer_count
FROM dim_customers AS earlier
JOIN dim_customers AS later ON later.customer_id = earlier.customer_id AND later.__start_at = earlier.__end_at
WHERE later.membership_level <> earlier.membership_level
GROUP BY ALL
