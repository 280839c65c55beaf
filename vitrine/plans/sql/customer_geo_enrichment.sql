-- Customers with their postcode's cleaned coordinates, city and state.
SELECT c.customer_id, c.customer_unique_id, c.customer_zip_code_prefix, c.customer_state,
       g.geolocation_lat AS geo_lat, g.geolocation_lng AS geo_lng, g.geolocation_city AS geo_city,
       g.geolocation_state AS geo_state, c.customer_state = g.geolocation_state AS state_matches
FROM c_customers c
LEFT JOIN c_geolocation g ON c.customer_zip_code_prefix = g.geolocation_zip_code_prefix
