-- First and last five cleaned items in key order.
, h AS (SELECT * FROM c_items ORDER BY order_id, order_item_id LIMIT 5),
t AS (SELECT * FROM c_items ORDER BY order_id DESC, order_item_id DESC LIMIT 5)
SELECT 'head' AS "end", CAST(row_number() OVER (ORDER BY order_id, order_item_id) AS INTEGER) AS position, * FROM h
UNION ALL
SELECT 'tail' AS "end", CAST(row_number() OVER (ORDER BY order_id, order_item_id) AS INTEGER) AS position, * FROM t
