-- Share of persons with more than one valid order.
, t AS (
    SELECT count(*) AS customers, count(*) FILTER (WHERE total_orders > 1) AS repeat_customers
    FROM person_metrics
)
SELECT customers, repeat_customers, CASE WHEN customers IS NULL OR customers = 0 THEN NULL ELSE CAST(CAST((sign((repeat_customers) * 10000) * sign(customers) * ((2 * abs((repeat_customers) * 10000) + abs(customers)) // (2 * abs(customers)))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END AS repeat_customer_rate_pct
FROM t
