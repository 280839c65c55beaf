-- Late rate and mean day counts per customer state and purchase quarter.
, t AS (
    SELECT c.customer_state,
           CAST(year(o.order_purchase_timestamp) AS VARCHAR) || '-Q' || CAST(quarter(o.order_purchase_timestamp) AS VARCHAR)
               AS year_quarter,
           count(*) AS delivered_orders, count(*) FILTER (WHERE o.is_late) AS late_orders,
           sum(o.delivery_time_days) AS sd, sum(o.target_delivery_time_days) AS st
    FROM c_orders o JOIN c_customers c ON o.customer_id = c.customer_id
    WHERE o.is_late IS NOT NULL
    GROUP BY ALL
)
SELECT customer_state, year_quarter, delivered_orders, late_orders,
       CASE WHEN delivered_orders IS NULL OR delivered_orders = 0 THEN NULL ELSE CAST(CAST((sign((late_orders) * 10000) * sign(delivered_orders) * ((2 * abs((late_orders) * 10000) + abs(delivered_orders)) // (2 * abs(delivered_orders)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END AS late_rate_pct,
       CAST(CAST((sign(sd * 100) * sign(delivered_orders) * ((2 * abs(sd * 100) + abs(delivered_orders)) // (2 * abs(delivered_orders)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS avg_delivery_days,
       CAST(CAST((sign(st * 100) * sign(delivered_orders) * ((2 * abs(st * 100) + abs(delivered_orders)) // (2 * abs(delivered_orders)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS avg_target_days
FROM t ORDER BY customer_state, year_quarter
