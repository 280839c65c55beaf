-- Sales measures for every subset of state, category and quarter.
, s AS (
    SELECT star.order_id, star.total_item_value, star.customer_unique_id, star.customer_state,
           p.product_category_name_english, star.year_quarter
    FROM star LEFT JOIN c_products p ON star.product_id = p.product_id
),
g AS (
    SELECT concat_ws('+', CASE WHEN grouping(customer_state) = 0 THEN 'customer_state' END,
                     CASE WHEN grouping(product_category_name_english) = 0 THEN 'product_category_name_english' END,
                     CASE WHEN grouping(year_quarter) = 0 THEN 'year_quarter' END) AS grain,
           customer_state, product_category_name_english, year_quarter,
           sum(total_item_value) AS total_revenue, count(DISTINCT order_id) AS total_orders,
           count(DISTINCT customer_unique_id) AS customers
    FROM s GROUP BY CUBE (customer_state, product_category_name_english, year_quarter)
)
SELECT CASE WHEN grain = '' THEN 'total' ELSE grain END AS grain, customer_state, product_category_name_english, year_quarter,
       CAST(total_revenue AS DECIMAL(21,2)) AS total_revenue, total_orders,
       CAST(CAST((2 * CAST(total_revenue * 100 AS HUGEINT) + total_orders) // (2 * total_orders) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS aov,
       customers
FROM g
