-- One row per padded postcode prefix.
SELECT * FROM c_geolocation
