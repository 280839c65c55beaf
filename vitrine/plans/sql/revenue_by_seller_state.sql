-- Revenue, orders and late-delivery rate per seller state and quarter.
, t AS (
    SELECT sl.seller_state, s.year_quarter, sum(s.total_item_value) AS total_revenue, count(*) AS item_rows,
           count(DISTINCT s.order_id) AS total_orders,
           count(DISTINCT s.order_id) FILTER (WHERE o.is_late IS NOT NULL) AS delivered_orders,
           count(DISTINCT s.order_id) FILTER (WHERE o.is_late) AS late_orders
    FROM star s
    JOIN c_orders o ON s.order_id = o.order_id
    LEFT JOIN c_sellers sl ON s.seller_id = sl.seller_id
    GROUP BY ALL
)
SELECT seller_state, year_quarter, CAST(total_revenue AS DECIMAL(21,2)) AS total_revenue, item_rows,
       total_orders, delivered_orders, late_orders, CASE WHEN delivered_orders IS NULL OR delivered_orders = 0 THEN NULL ELSE CAST(CAST((sign((late_orders) * 10000) * sign(delivered_orders) * ((2 * abs((late_orders) * 10000) + abs(delivered_orders)) // (2 * abs(delivered_orders)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END AS late_rate_pct
FROM t ORDER BY 1, 2
