-- Grand totals over the star.
, t AS (
    SELECT sum(total_item_value) AS total_revenue, count(DISTINCT order_id) AS total_orders,
           count(DISTINCT customer_unique_id) AS customers
    FROM star
)
SELECT CAST(total_revenue AS DECIMAL(21,2)) AS total_revenue, total_orders,
       CASE WHEN total_orders = 0 THEN NULL ELSE CAST(CAST((sign(CAST((total_revenue) * 100 AS HUGEINT)) * sign(total_orders) * ((2 * abs(CAST((total_revenue) * 100 AS HUGEINT)) + abs(total_orders)) // (2 * abs(total_orders)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END AS aov,
       customers
FROM t
