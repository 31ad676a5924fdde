SELECT order_id,
       date_trunc('month', order_date)::DATE AS month,
       date_trunc('quarter', order_date)::DATE AS quarter,
       date_diff('month', order_date, DATE '2026-03-09')::INTEGER AS age_months,
       (DATE '2026-03-09' - order_date)::INTEGER AS age_days,
       (order_date + INTERVAL 1 MONTH)::DATE AS month_later,
       order_date + 30 AS thirty_days_later,
       make_timestamp(epoch_us(_ingested_at))::DATE AS ingested_on
FROM order_records
