-- First five cleaned geolocation rows by prefix.
SELECT CAST(row_number() OVER (ORDER BY geolocation_zip_code_prefix) AS INTEGER) AS position, *
FROM c_geolocation ORDER BY geolocation_zip_code_prefix LIMIT 5
