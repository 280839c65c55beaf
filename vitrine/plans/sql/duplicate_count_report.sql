-- Whole-row duplicates per raw table (geolocation on padded data columns).
, c_geo_padded_nl AS (
    SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state
    FROM c_geo_padded
)
SELECT 'shop_orders' AS table_name, (SELECT count(*) FROM shop_orders) AS rows,
       (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS duplicate_rows
UNION ALL
SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS rows,
       (SELECT count(*) FROM customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS duplicate_rows
UNION ALL
SELECT 'order_items' AS table_name, (SELECT count(*) FROM order_items) AS rows,
       (SELECT count(*) FROM order_items) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS duplicate_rows
UNION ALL
SELECT 'order_payments' AS table_name, (SELECT count(*) FROM order_payments) AS rows,
       (SELECT count(*) FROM order_payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)) AS duplicate_rows
UNION ALL
SELECT 'order_reviews' AS table_name, (SELECT count(*) FROM order_reviews) AS rows,
       (SELECT count(*) FROM order_reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews)) AS duplicate_rows
UNION ALL
SELECT 'products' AS table_name, (SELECT count(*) FROM products) AS rows,
       (SELECT count(*) FROM products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS duplicate_rows
UNION ALL
SELECT 'category_translation' AS table_name, (SELECT count(*) FROM category_translation) AS rows,
       (SELECT count(*) FROM category_translation) - (SELECT count(*) FROM (SELECT DISTINCT * FROM category_translation)) AS duplicate_rows
UNION ALL
SELECT 'sellers' AS table_name, (SELECT count(*) FROM sellers) AS rows,
       (SELECT count(*) FROM sellers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers)) AS duplicate_rows
UNION ALL
SELECT 'geolocation' AS table_name, (SELECT count(*) FROM geolocation) AS rows,
       (SELECT count(*) FROM geolocation) - (SELECT count(*) FROM (SELECT DISTINCT * FROM c_geo_padded_nl)) AS duplicate_rows
