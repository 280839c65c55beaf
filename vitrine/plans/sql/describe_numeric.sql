-- Summary statistics with interpolated quartiles of the cleaned numeric columns.
SELECT 'order_items' AS table_name, 'price' AS column_name, count(price) AS count,
       avg(CAST(price AS DOUBLE)) AS mean, stddev_samp(CAST(price AS DOUBLE)) AS std,
       min(CAST(price AS DOUBLE)) AS min,
       quantile_cont(CAST(price AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(price AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(price AS DOUBLE), 0.75) AS p75, max(CAST(price AS DOUBLE)) AS max
FROM c_items
UNION ALL
SELECT 'order_items' AS table_name, 'freight_value' AS column_name, count(freight_value) AS count,
       avg(CAST(freight_value AS DOUBLE)) AS mean, stddev_samp(CAST(freight_value AS DOUBLE)) AS std,
       min(CAST(freight_value AS DOUBLE)) AS min,
       quantile_cont(CAST(freight_value AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(freight_value AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(freight_value AS DOUBLE), 0.75) AS p75, max(CAST(freight_value AS DOUBLE)) AS max
FROM c_items
UNION ALL
SELECT 'order_payment' AS table_name, 'payment_sequential' AS column_name, count(payment_sequential) AS count,
       avg(CAST(payment_sequential AS DOUBLE)) AS mean, stddev_samp(CAST(payment_sequential AS DOUBLE)) AS std,
       min(CAST(payment_sequential AS DOUBLE)) AS min,
       quantile_cont(CAST(payment_sequential AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(payment_sequential AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(payment_sequential AS DOUBLE), 0.75) AS p75, max(CAST(payment_sequential AS DOUBLE)) AS max
FROM c_payments
UNION ALL
SELECT 'order_payment' AS table_name, 'payment_installments' AS column_name, count(payment_installments) AS count,
       avg(CAST(payment_installments AS DOUBLE)) AS mean, stddev_samp(CAST(payment_installments AS DOUBLE)) AS std,
       min(CAST(payment_installments AS DOUBLE)) AS min,
       quantile_cont(CAST(payment_installments AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(payment_installments AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(payment_installments AS DOUBLE), 0.75) AS p75, max(CAST(payment_installments AS DOUBLE)) AS max
FROM c_payments
UNION ALL
SELECT 'order_payment' AS table_name, 'payment_value' AS column_name, count(payment_value) AS count,
       avg(CAST(payment_value AS DOUBLE)) AS mean, stddev_samp(CAST(payment_value AS DOUBLE)) AS std,
       min(CAST(payment_value AS DOUBLE)) AS min,
       quantile_cont(CAST(payment_value AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(payment_value AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(payment_value AS DOUBLE), 0.75) AS p75, max(CAST(payment_value AS DOUBLE)) AS max
FROM c_payments
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_score' AS column_name, count(review_score) AS count,
       avg(CAST(review_score AS DOUBLE)) AS mean, stddev_samp(CAST(review_score AS DOUBLE)) AS std,
       min(CAST(review_score AS DOUBLE)) AS min,
       quantile_cont(CAST(review_score AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(review_score AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(review_score AS DOUBLE), 0.75) AS p75, max(CAST(review_score AS DOUBLE)) AS max
FROM c_reviews
UNION ALL
SELECT 'orders' AS table_name, 'delivery_time_days' AS column_name, count(delivery_time_days) AS count,
       avg(CAST(delivery_time_days AS DOUBLE)) AS mean, stddev_samp(CAST(delivery_time_days AS DOUBLE)) AS std,
       min(CAST(delivery_time_days AS DOUBLE)) AS min,
       quantile_cont(CAST(delivery_time_days AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(delivery_time_days AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(delivery_time_days AS DOUBLE), 0.75) AS p75, max(CAST(delivery_time_days AS DOUBLE)) AS max
FROM c_orders
UNION ALL
SELECT 'orders' AS table_name, 'target_delivery_time_days' AS column_name, count(target_delivery_time_days) AS count,
       avg(CAST(target_delivery_time_days AS DOUBLE)) AS mean, stddev_samp(CAST(target_delivery_time_days AS DOUBLE)) AS std,
       min(CAST(target_delivery_time_days AS DOUBLE)) AS min,
       quantile_cont(CAST(target_delivery_time_days AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(target_delivery_time_days AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(target_delivery_time_days AS DOUBLE), 0.75) AS p75, max(CAST(target_delivery_time_days AS DOUBLE)) AS max
FROM c_orders
UNION ALL
SELECT 'products' AS table_name, 'product_name_length' AS column_name, count(product_name_length) AS count,
       avg(CAST(product_name_length AS DOUBLE)) AS mean, stddev_samp(CAST(product_name_length AS DOUBLE)) AS std,
       min(CAST(product_name_length AS DOUBLE)) AS min,
       quantile_cont(CAST(product_name_length AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(product_name_length AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(product_name_length AS DOUBLE), 0.75) AS p75, max(CAST(product_name_length AS DOUBLE)) AS max
FROM c_products
UNION ALL
SELECT 'products' AS table_name, 'product_description_length' AS column_name, count(product_description_length) AS count,
       avg(CAST(product_description_length AS DOUBLE)) AS mean, stddev_samp(CAST(product_description_length AS DOUBLE)) AS std,
       min(CAST(product_description_length AS DOUBLE)) AS min,
       quantile_cont(CAST(product_description_length AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(product_description_length AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(product_description_length AS DOUBLE), 0.75) AS p75, max(CAST(product_description_length AS DOUBLE)) AS max
FROM c_products
UNION ALL
SELECT 'products' AS table_name, 'product_photos_qty' AS column_name, count(product_photos_qty) AS count,
       avg(CAST(product_photos_qty AS DOUBLE)) AS mean, stddev_samp(CAST(product_photos_qty AS DOUBLE)) AS std,
       min(CAST(product_photos_qty AS DOUBLE)) AS min,
       quantile_cont(CAST(product_photos_qty AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(product_photos_qty AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(product_photos_qty AS DOUBLE), 0.75) AS p75, max(CAST(product_photos_qty AS DOUBLE)) AS max
FROM c_products
UNION ALL
SELECT 'products' AS table_name, 'product_weight_g' AS column_name, count(product_weight_g) AS count,
       avg(CAST(product_weight_g AS DOUBLE)) AS mean, stddev_samp(CAST(product_weight_g AS DOUBLE)) AS std,
       min(CAST(product_weight_g AS DOUBLE)) AS min,
       quantile_cont(CAST(product_weight_g AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(product_weight_g AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(product_weight_g AS DOUBLE), 0.75) AS p75, max(CAST(product_weight_g AS DOUBLE)) AS max
FROM c_products
UNION ALL
SELECT 'products' AS table_name, 'product_length_cm' AS column_name, count(product_length_cm) AS count,
       avg(CAST(product_length_cm AS DOUBLE)) AS mean, stddev_samp(CAST(product_length_cm AS DOUBLE)) AS std,
       min(CAST(product_length_cm AS DOUBLE)) AS min,
       quantile_cont(CAST(product_length_cm AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(product_length_cm AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(product_length_cm AS DOUBLE), 0.75) AS p75, max(CAST(product_length_cm AS DOUBLE)) AS max
FROM c_products
UNION ALL
SELECT 'products' AS table_name, 'product_height_cm' AS column_name, count(product_height_cm) AS count,
       avg(CAST(product_height_cm AS DOUBLE)) AS mean, stddev_samp(CAST(product_height_cm AS DOUBLE)) AS std,
       min(CAST(product_height_cm AS DOUBLE)) AS min,
       quantile_cont(CAST(product_height_cm AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(product_height_cm AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(product_height_cm AS DOUBLE), 0.75) AS p75, max(CAST(product_height_cm AS DOUBLE)) AS max
FROM c_products
UNION ALL
SELECT 'products' AS table_name, 'product_width_cm' AS column_name, count(product_width_cm) AS count,
       avg(CAST(product_width_cm AS DOUBLE)) AS mean, stddev_samp(CAST(product_width_cm AS DOUBLE)) AS std,
       min(CAST(product_width_cm AS DOUBLE)) AS min,
       quantile_cont(CAST(product_width_cm AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(product_width_cm AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(product_width_cm AS DOUBLE), 0.75) AS p75, max(CAST(product_width_cm AS DOUBLE)) AS max
FROM c_products
