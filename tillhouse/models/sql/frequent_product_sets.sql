-- Grows each basket's frequent sets by one later product at a time.
-- uses: line_items_current
WITH RECURSIVE contents AS (
    SELECT order_id, product_name, baskets, count(*) OVER (PARTITION BY product_name) / baskets AS single_support
    FROM (SELECT DISTINCT order_id, product_name FROM line_items_current),
         (SELECT count(DISTINCT order_id) AS baskets FROM line_items_current)
), subsets(order_id, products, independent_support, baskets) AS (
    SELECT order_id, [product_name], single_support, baskets FROM contents
    UNION ALL
    SELECT order_id, list_append(products, product_name) AS grown, independent_support * single_support, c.baskets
    FROM subsets
    JOIN contents AS c USING (order_id)
    WHERE product_name > products[-1]
    QUALIFY count(*) OVER (PARTITION BY grown) >= greatest(5, c.baskets / 500)
)
SELECT products,
       len(products)::INTEGER AS set_size,
       count(*) AS order_count,
       count(*) / any_value(baskets) AS support,
       support / any_value(independent_support) AS lift
FROM subsets
WHERE len(products) > 1
GROUP BY products
