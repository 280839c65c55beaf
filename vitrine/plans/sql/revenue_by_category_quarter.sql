-- Revenue, fact rows and orders per English category and quarter.
SELECT s.year_quarter, p.product_category_name_english,
       CAST(sum(s.total_item_value) AS DECIMAL(21,2)) AS total_revenue,
       count(*) AS item_rows, count(DISTINCT s.order_id) AS total_orders
FROM star s
LEFT JOIN c_products p ON s.product_id = p.product_id
GROUP BY ALL
ORDER BY 1, 2
