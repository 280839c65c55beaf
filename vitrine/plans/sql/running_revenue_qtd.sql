-- Daily revenue and its running total within the quarter.
, daily AS (
    SELECT full_date, year_quarter, sum(total_item_value) AS daily_revenue
    FROM star GROUP BY ALL
)
SELECT full_date, year_quarter, CAST(daily_revenue AS DECIMAL(21,2)) AS daily_revenue,
       CAST(sum(daily_revenue) OVER (PARTITION BY year_quarter ORDER BY full_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(21,2)) AS revenue_qtd
FROM daily ORDER BY full_date
