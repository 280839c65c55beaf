-- Cleaned tables over the raw export views, as DuckDB common table expressions.
-- Every query file continues this WITH list.
WITH
c_customers AS (
    SELECT customer_id, customer_unique_id,
           CASE WHEN length(customer_zip_code_prefix) >= 5 THEN customer_zip_code_prefix
                ELSE lpad(customer_zip_code_prefix, 5, '0') END AS customer_zip_code_prefix,
           customer_city, customer_state
    FROM customers
),
c_sellers AS (
    SELECT seller_id,
           CASE WHEN length(seller_zip_code_prefix) >= 5 THEN seller_zip_code_prefix
                ELSE lpad(seller_zip_code_prefix, 5, '0') END AS seller_zip_code_prefix,
           seller_city, seller_state
    FROM sellers
),
c_orders_ts AS (
    SELECT order_id, customer_id, order_status,
           strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS order_purchase_timestamp,
           strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') AS order_approved_at,
           strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') AS order_delivered_carrier_date,
           strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') AS order_delivered_customer_date,
           strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') AS order_estimated_delivery_date
    FROM shop_orders
),
c_orders_days AS (
    SELECT *,
           CAST(floor((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp))
                      / 86400000000.0) AS INTEGER) AS delivery_time_days,
           CAST(floor((epoch_us(order_estimated_delivery_date) - epoch_us(order_purchase_timestamp))
                      / 86400000000.0) AS INTEGER) AS target_delivery_time_days
    FROM c_orders_ts
),
c_orders AS (
    SELECT *, delivery_time_days > target_delivery_time_days AS is_late FROM c_orders_days
),
c_items AS (
    SELECT order_id, CAST(order_item_id AS INTEGER) AS order_item_id, product_id, seller_id,
           strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') AS shipping_limit_date,
           CAST(round_even(price * 100.0, 0) / 100.0 AS DECIMAL(10,2)) AS price,
           CAST(round_even(freight_value * 100.0, 0) / 100.0 AS DECIMAL(10,2)) AS freight_value
    FROM order_items
),
c_payments AS (
    SELECT order_id, CAST(payment_sequential AS INTEGER) AS payment_sequential, payment_type,
           CAST(payment_installments AS INTEGER) AS payment_installments,
           CAST(round_even(payment_value * 100.0, 0) / 100.0 AS DECIMAL(12,2)) AS payment_value
    FROM order_payments
),
c_reviews AS (
    SELECT review_id, order_id, CAST(review_score AS INTEGER) AS review_score,
           CASE WHEN review_comment_title IS NULL OR review_comment_title = '' THEN 'No title'
                ELSE review_comment_title END AS review_comment_title,
           CASE WHEN review_comment_message IS NULL OR review_comment_message = '' THEN 'No comment'
                ELSE review_comment_message END AS review_comment_message,
           strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') AS review_creation_date,
           strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') AS review_answer_timestamp
    FROM order_reviews
),
c_translation AS (
    SELECT product_category_name, product_category_name_english FROM category_translation
    UNION ALL
    SELECT * FROM (VALUES
        ('portateis_cozinha_e_preparadores_de_alimentos', 'portable_kitchen_food_preparers'),
        ('pc_gamer', 'pc_gamer'),
        ('Unknown', 'Unknown')) AS m(product_category_name, product_category_name_english)
),
c_products_filled AS (
    SELECT product_id, coalesce(product_category_name, 'Unknown') AS product_category_name,
           product_name_lenght AS product_name_length,
           product_description_lenght AS product_description_length,
           product_photos_qty, product_weight_g, product_length_cm, product_height_cm,
           product_width_cm
    FROM products
),
c_products AS (
    SELECT p.product_id, p.product_category_name, p.product_name_length,
           p.product_description_length, p.product_photos_qty, p.product_weight_g,
           p.product_length_cm, p.product_height_cm, p.product_width_cm,
           t.product_category_name_english
    FROM c_products_filled p
    LEFT JOIN c_translation t ON p.product_category_name = t.product_category_name
),
c_geo_padded AS (
    SELECT CASE WHEN length(geolocation_zip_code_prefix) >= 5 THEN geolocation_zip_code_prefix
                ELSE lpad(geolocation_zip_code_prefix, 5, '0') END AS geolocation_zip_code_prefix,
           geolocation_lat, geolocation_lng, geolocation_city, geolocation_state, line_no
    FROM geolocation
),
c_geo_distinct AS (
    SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city,
           geolocation_state, min(line_no) AS line_no
    FROM c_geo_padded
    GROUP BY ALL
),
c_geolocation AS (
    SELECT geolocation_zip_code_prefix,
           avg(geolocation_lat) AS geolocation_lat,
           avg(geolocation_lng) AS geolocation_lng,
           arg_min(geolocation_city, line_no) FILTER (WHERE geolocation_city IS NOT NULL) AS geolocation_city,
           arg_min(geolocation_state, line_no) FILTER (WHERE geolocation_state IS NOT NULL) AS geolocation_state
    FROM c_geo_distinct
    WHERE geolocation_zip_code_prefix IS NOT NULL
    GROUP BY geolocation_zip_code_prefix
),
fact AS (
    SELECT i.order_id, i.order_item_id, o.customer_id, i.product_id, i.seller_id,
           CAST(strftime(o.order_purchase_timestamp, '%Y%m%d') AS INTEGER) AS order_date_key,
           o.order_purchase_timestamp, o.order_approved_at, o.order_delivered_customer_date,
           o.order_estimated_delivery_date, i.price, i.freight_value,
           i.price + i.freight_value AS total_item_value, p.payment_value, o.order_status,
           o.delivery_time_days, o.target_delivery_time_days
    FROM c_items i
    JOIN c_orders o ON i.order_id = o.order_id
    LEFT JOIN c_payments p ON i.order_id = p.order_id AND p.payment_sequential = 1
),
valid_fact AS (
    SELECT * FROM fact WHERE order_status NOT IN ('canceled', 'unavailable')
),
dim_date AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
           CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
           CAST(month(d) AS INTEGER) AS month,
           CAST(year(d) AS VARCHAR) || '-Q' || CAST(quarter(d) AS VARCHAR) AS year_quarter,
           strftime(d, '%Y-%m') AS year_month,
           CAST(dayofweek(d) AS INTEGER) AS day_of_week
    FROM generate_series(DATE '2016-01-01', DATE '2020-12-31', INTERVAL 1 DAY) AS s(d)
),
star AS (
    SELECT f.*, c.customer_unique_id, c.customer_state, d.full_date, d.year, d.quarter,
           d.year_quarter, d.year_month, d.day_of_week
    FROM valid_fact f
    JOIN c_customers c ON f.customer_id = c.customer_id
    JOIN dim_date d ON f.order_date_key = d.date_key
),
person_metrics AS (
    SELECT c.customer_unique_id,
           count(DISTINCT f.order_id) AS total_orders,
           sum(f.total_item_value) AS total_revenue,
           CAST(min(f.order_purchase_timestamp) AS DATE) AS first_order_date,
           CAST(max(f.order_purchase_timestamp) AS DATE) AS last_order_date
    FROM valid_fact f
    JOIN c_customers c ON f.customer_id = c.customer_id
    GROUP BY c.customer_unique_id
)
