-- Freight as a share of item value per customer state and quarter.
, t AS (
    SELECT customer_state, year_quarter, sum(total_item_value) AS total_value, sum(freight_value) AS total_freight
    FROM star GROUP BY ALL
)
SELECT customer_state, year_quarter, CAST(total_value AS DECIMAL(21,2)) AS total_value,
       CAST(total_freight AS DECIMAL(21,2)) AS total_freight,
       CASE WHEN CAST((total_value) * 100 AS HUGEINT) IS NULL OR CAST((total_value) * 100 AS HUGEINT) = 0 THEN NULL ELSE CAST(CAST((sign((CAST((total_freight) * 100 AS HUGEINT)) * 10000) * sign(CAST((total_value) * 100 AS HUGEINT)) * ((2 * abs((CAST((total_freight) * 100 AS HUGEINT)) * 10000) + abs(CAST((total_value) * 100 AS HUGEINT))) // (2 * abs(CAST((total_value) * 100 AS HUGEINT))))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END AS freight_share_pct
FROM t ORDER BY 1, 2
