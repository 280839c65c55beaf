-- Raw tables and their row counts.
SELECT 'shop_orders' AS table_name, count(*) AS rows FROM shop_orders
UNION ALL
SELECT 'customers' AS table_name, count(*) AS rows FROM customers
UNION ALL
SELECT 'order_items' AS table_name, count(*) AS rows FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, count(*) AS rows FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, count(*) AS rows FROM order_reviews
UNION ALL
SELECT 'products' AS table_name, count(*) AS rows FROM products
UNION ALL
SELECT 'category_translation' AS table_name, count(*) AS rows FROM category_translation
UNION ALL
SELECT 'sellers' AS table_name, count(*) AS rows FROM sellers
UNION ALL
SELECT 'geolocation' AS table_name, count(*) AS rows FROM geolocation
