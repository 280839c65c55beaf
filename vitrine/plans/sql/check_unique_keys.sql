-- Repeated key values of the cleaned tables' grains.
SELECT 'customers' AS table_name, coalesce(CAST(customer_id AS VARCHAR), '') AS key_value, count(*) AS occurrences FROM c_customers GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'orders' AS table_name, coalesce(CAST(order_id AS VARCHAR), '') AS key_value, count(*) AS occurrences FROM c_orders GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'order_items' AS table_name, coalesce(CAST(order_id AS VARCHAR), '') || '|' || coalesce(CAST(order_item_id AS VARCHAR), '') AS key_value, count(*) AS occurrences FROM c_items GROUP BY order_id, order_item_id HAVING count(*) > 1
UNION ALL
SELECT 'order_payment' AS table_name, coalesce(CAST(order_id AS VARCHAR), '') || '|' || coalesce(CAST(payment_sequential AS VARCHAR), '') AS key_value, count(*) AS occurrences FROM c_payments GROUP BY order_id, payment_sequential HAVING count(*) > 1
UNION ALL
SELECT 'products' AS table_name, coalesce(CAST(product_id AS VARCHAR), '') AS key_value, count(*) AS occurrences FROM c_products GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'sellers' AS table_name, coalesce(CAST(seller_id AS VARCHAR), '') AS key_value, count(*) AS occurrences FROM c_sellers GROUP BY seller_id HAVING count(*) > 1
UNION ALL
SELECT 'category_name_translation' AS table_name, coalesce(CAST(product_category_name AS VARCHAR), '') AS key_value, count(*) AS occurrences FROM c_translation GROUP BY product_category_name HAVING count(*) > 1
UNION ALL
SELECT 'geolocation' AS table_name, coalesce(CAST(geolocation_zip_code_prefix AS VARCHAR), '') AS key_value, count(*) AS occurrences FROM c_geolocation GROUP BY geolocation_zip_code_prefix HAVING count(*) > 1
