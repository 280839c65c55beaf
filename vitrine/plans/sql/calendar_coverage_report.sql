-- Orders before, inside and after the 2016-2020 calendar.
, pos AS (
    SELECT CASE WHEN CAST(order_purchase_timestamp AS DATE) < DATE '2016-01-01' THEN 'before'
                WHEN CAST(order_purchase_timestamp AS DATE) > DATE '2020-12-31' THEN 'after'
                ELSE 'inside' END AS position, order_purchase_timestamp
    FROM c_orders
),
agg AS (
    SELECT position, count(*) AS orders, min(order_purchase_timestamp) AS first_purchase,
           max(order_purchase_timestamp) AS last_purchase
    FROM pos GROUP BY 1
)
SELECT p.position, coalesce(a.orders, 0) AS orders, a.first_purchase, a.last_purchase
FROM (VALUES ('before', 1), ('inside', 2), ('after', 3)) AS p(position, o)
LEFT JOIN agg a USING (position)
ORDER BY p.o
