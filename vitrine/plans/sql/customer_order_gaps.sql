-- Days between consecutive valid orders of each person.
, po AS (
    SELECT DISTINCT c.customer_unique_id, f.order_id, f.order_purchase_timestamp
    FROM valid_fact f JOIN c_customers c ON f.customer_id = c.customer_id
),
l AS (
    SELECT *, lag(order_id) OVER w AS previous_order_id, lag(order_purchase_timestamp) OVER w AS pts
    FROM po WINDOW w AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id)
)
SELECT customer_unique_id, order_id, previous_order_id,
       CAST(date_diff('day', CAST(pts AS DATE), CAST(order_purchase_timestamp AS DATE)) AS INTEGER) AS gap_days
FROM l WHERE previous_order_id IS NOT NULL
