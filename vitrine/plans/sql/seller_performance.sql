-- Per seller over valid orders: rows, orders, revenue, delivered and late orders.
, t AS (
    SELECT f.seller_id, count(*) AS item_rows, count(DISTINCT f.order_id) AS total_orders,
           sum(f.total_item_value) AS total_revenue,
           count(DISTINCT f.order_id) FILTER (WHERE o.is_late IS NOT NULL) AS delivered_orders,
           count(DISTINCT f.order_id) FILTER (WHERE o.is_late) AS late_orders
    FROM valid_fact f JOIN c_orders o ON f.order_id = o.order_id
    GROUP BY f.seller_id
)
SELECT seller_id, item_rows, total_orders, CAST(total_revenue AS DECIMAL(21,2)) AS total_revenue,
       delivered_orders, late_orders, CASE WHEN delivered_orders IS NULL OR delivered_orders = 0 THEN NULL ELSE CAST(CAST((sign((late_orders) * 10000) * sign(delivered_orders) * ((2 * abs((late_orders) * 10000) + abs(delivered_orders)) // (2 * abs(delivered_orders)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END AS late_rate_pct
FROM t ORDER BY seller_id
