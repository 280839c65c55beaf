-- Sellers with their postcode's cleaned coordinates, city and state.
SELECT s.seller_id, s.seller_zip_code_prefix, s.seller_state,
       g.geolocation_lat AS geo_lat, g.geolocation_lng AS geo_lng, g.geolocation_city AS geo_city,
       g.geolocation_state AS geo_state, s.seller_state = g.geolocation_state AS state_matches
FROM c_sellers s
LEFT JOIN c_geolocation g ON s.seller_zip_code_prefix = g.geolocation_zip_code_prefix
