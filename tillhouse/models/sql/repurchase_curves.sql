-- uses: order_facts
WITH purchases AS (
    SELECT DISTINCT customer_id, membership_level, order_date FROM order_facts WHERE order_date < DATE '2026-03-09'
), waits AS (
    SELECT p.membership_level,
           (coalesce(min(later.order_date), DATE '2026-03-08') - p.order_date)::INTEGER AS waited,
           count(later.order_date) > 0 AS is_repeated
    FROM purchases AS p
    LEFT JOIN purchases AS later ON later.customer_id = p.customer_id AND later.order_date > p.order_date
    GROUP BY p.customer_id, p.membership_level, p.order_date
), steps AS (
    SELECT membership_level, days, count(*) AS waiting, count(*) FILTER (is_repeated AND waited = days) AS repeated
    FROM (SELECT DISTINCT membership_level, waited AS days FROM waits WHERE is_repeated)
    JOIN waits USING (membership_level)
    WHERE waited >= days
    GROUP BY membership_level, days
)
SELECT *, 1 - product(1 - repeated / waiting) OVER (PARTITION BY membership_level ORDER BY days) AS repeat_share
FROM steps
