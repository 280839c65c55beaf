-- Revenue and orders per day of week of purchase.
, t AS (
    SELECT day_of_week, sum(total_item_value) AS total_revenue, count(DISTINCT order_id) AS total_orders
    FROM star GROUP BY ALL
)
SELECT day_of_week,
       rpad(CASE day_of_week WHEN 0 THEN 'Sunday' WHEN 1 THEN 'Monday' WHEN 2 THEN 'Tuesday'
            WHEN 3 THEN 'Wednesday' WHEN 4 THEN 'Thursday' WHEN 5 THEN 'Friday' ELSE 'Saturday' END,
            9, ' ') AS day_name,
       day_of_week IN (0, 6) AS is_weekend,
       CAST(total_revenue AS DECIMAL(21,2)) AS total_revenue, total_orders,
       CAST(CAST((sign(CAST((total_revenue) * 100 AS HUGEINT)) * sign(total_orders) * ((2 * abs(CAST((total_revenue) * 100 AS HUGEINT)) + abs(total_orders)) // (2 * abs(total_orders)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS aov
FROM t ORDER BY day_of_week
