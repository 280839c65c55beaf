-- Payments per type and purchase quarter over valid orders.
, t AS (
    SELECT CAST(year(o.order_purchase_timestamp) AS VARCHAR) || '-Q' || CAST(quarter(o.order_purchase_timestamp) AS VARCHAR)
               AS year_quarter,
           p.payment_type, count(*) AS payment_rows, count(DISTINCT p.order_id) AS orders,
           sum(p.payment_value) AS total_value, sum(p.payment_installments) AS inst
    FROM c_payments p JOIN c_orders o ON p.order_id = o.order_id
    WHERE o.order_status NOT IN ('canceled', 'unavailable')
    GROUP BY ALL
)
SELECT year_quarter, payment_type, payment_rows, orders, CAST(total_value AS DECIMAL(22,2)) AS total_value,
       CAST(CAST((sign(inst * 100) * sign(payment_rows) * ((2 * abs(inst * 100) + abs(payment_rows)) // (2 * abs(payment_rows)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS avg_installments
FROM t ORDER BY 1, 2
