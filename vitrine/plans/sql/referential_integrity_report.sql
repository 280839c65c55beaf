-- Orphan rows per relationship of the raw export.
SELECT 'order_items.order_id->shop_orders.order_id' AS relationship, count(*) AS child_rows,
       count(*) FILTER (WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT order_id) FILTER (WHERE order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS orphan_keys
FROM order_items
UNION ALL
SELECT 'order_payments.order_id->shop_orders.order_id' AS relationship, count(*) AS child_rows,
       count(*) FILTER (WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT order_id) FILTER (WHERE order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS orphan_keys
FROM order_payments
UNION ALL
SELECT 'order_reviews.order_id->shop_orders.order_id' AS relationship, count(*) AS child_rows,
       count(*) FILTER (WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT order_id) FILTER (WHERE order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS orphan_keys
FROM order_reviews
UNION ALL
SELECT 'shop_orders.customer_id->customers.customer_id' AS relationship, count(*) AS child_rows,
       count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT customer_id) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS orphan_keys
FROM shop_orders
UNION ALL
SELECT 'order_items.product_id->products.product_id' AS relationship, count(*) AS child_rows,
       count(*) FILTER (WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT product_id) FILTER (WHERE product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)) AS orphan_keys
FROM order_items
UNION ALL
SELECT 'order_items.seller_id->sellers.seller_id' AS relationship, count(*) AS child_rows,
       count(*) FILTER (WHERE seller_id IS NULL OR seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT seller_id) FILTER (WHERE seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL)) AS orphan_keys
FROM order_items
UNION ALL
SELECT 'shop_orders.order_id->order_items.order_id' AS relationship, count(*) AS child_rows,
       count(*) FILTER (WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM order_items WHERE order_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT order_id) FILTER (WHERE order_id NOT IN (SELECT order_id FROM order_items WHERE order_id IS NOT NULL)) AS orphan_keys
FROM shop_orders
UNION ALL
SELECT 'shop_orders.order_id->order_payments.order_id' AS relationship, count(*) AS child_rows,
       count(*) FILTER (WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM order_payments WHERE order_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT order_id) FILTER (WHERE order_id NOT IN (SELECT order_id FROM order_payments WHERE order_id IS NOT NULL)) AS orphan_keys
FROM shop_orders
