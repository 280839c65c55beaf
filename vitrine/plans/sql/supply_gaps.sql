-- Distance to the item's seller and to the nearest seller of its category, by comparing all pairs.
, located AS (
    SELECT c.customer_state, c.customer_zip_code_prefix AS cz, s.seller_zip_code_prefix AS sz, p.product_category_name_english AS category,
           radians(gc.geolocation_lat) AS clat, radians(gc.geolocation_lng) AS clng, radians(gs.geolocation_lat) AS slat, radians(gs.geolocation_lng) AS slng
    FROM c_items i JOIN c_orders o ON i.order_id = o.order_id AND o.order_status NOT IN ('canceled', 'unavailable')
    JOIN c_customers c ON o.customer_id = c.customer_id
    JOIN c_sellers s ON i.seller_id = s.seller_id
    JOIN c_products p ON i.product_id = p.product_id AND p.product_category_name_english IS NOT NULL
    JOIN c_geolocation gc ON gc.geolocation_zip_code_prefix = c.customer_zip_code_prefix AND gc.geolocation_lat + gc.geolocation_lng IS NOT NULL
    JOIN c_geolocation gs ON gs.geolocation_zip_code_prefix = s.seller_zip_code_prefix AND gs.geolocation_lat + gs.geolocation_lng IS NOT NULL
),
demand AS (SELECT DISTINCT category, cz, clat, clng FROM located),
supply AS (SELECT DISTINCT category, slat, slng FROM located),
nearest AS (
    SELECT d.category, d.cz, min(2 * 6371 * asin(sqrt(least(1, pow(sin((slat - clat) / 2), 2) + cos(clat) * cos(slat) * pow(sin((slng - clng) / 2), 2))))) AS km
    FROM demand d JOIN supply s ON d.category = s.category GROUP BY ALL
)
SELECT l.customer_state, l.category AS product_category_name_english, count(*) AS items,
       avg(2 * 6371 * asin(sqrt(least(1, pow(sin((slat - clat) / 2), 2) + cos(clat) * cos(slat) * pow(sin((slng - clng) / 2), 2))))) AS avg_distance_km,
       avg(n.km) AS avg_nearest_km
FROM located l JOIN nearest n ON l.category = n.category AND l.cz = n.cz GROUP BY ALL
