-- Monthly revenue, orders, AOV, customers and change over the previous month row.
, m AS (
    SELECT year_month, sum(total_item_value) AS total_revenue, count(DISTINCT order_id) AS total_orders,
           count(DISTINCT customer_unique_id) AS customers
    FROM star GROUP BY ALL
),
a AS (SELECT *, CAST((total_revenue) * 100 AS HUGEINT) AS v FROM m),
l AS (SELECT *, lag(v) OVER (ORDER BY year_month) AS pv FROM a)
SELECT year_month, CAST(total_revenue AS DECIMAL(21,2)) AS total_revenue, total_orders,
       CAST(CAST((sign(v) * sign(total_orders) * ((2 * abs(v) + abs(total_orders)) // (2 * abs(total_orders)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS aov, customers, CASE WHEN pv IS NULL OR pv = 0 THEN NULL ELSE CAST(CAST((sign(((v) - (pv)) * 10000) * sign(pv) * ((2 * abs(((v) - (pv)) * 10000) + abs(pv)) // (2 * abs(pv)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END AS revenue_mom_pct
FROM l ORDER BY year_month
