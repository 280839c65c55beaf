-- The ten products with the highest revenue over valid orders.
, t AS (
    SELECT f.product_id, sum(f.total_item_value) AS total_revenue, count(*) AS item_rows
    FROM valid_fact f GROUP BY f.product_id
),
r AS (
    SELECT *, row_number() OVER (ORDER BY total_revenue DESC, product_id) AS product_rank FROM t
)
SELECT CAST(r.product_rank AS INTEGER) AS product_rank, r.product_id, p.product_category_name_english,
       CAST(r.total_revenue AS DECIMAL(21,2)) AS total_revenue, r.item_rows
FROM r LEFT JOIN c_products p ON r.product_id = p.product_id
WHERE r.product_rank <= 10
ORDER BY product_rank
