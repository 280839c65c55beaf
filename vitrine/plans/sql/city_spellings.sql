-- City spellings of one state that are at most two edits apart, by comparing all pairs.
, places AS (
    SELECT customer_state AS state, lower(customer_city) AS spelling, customer_zip_code_prefix AS postcode FROM c_customers
    UNION ALL SELECT seller_state, lower(seller_city), seller_zip_code_prefix FROM c_sellers
    UNION ALL SELECT geolocation_state, lower(geolocation_city), geolocation_zip_code_prefix FROM c_geo_padded
),
known AS (
    SELECT state, spelling, count(*) AS occurrences, list(DISTINCT postcode) FILTER (WHERE postcode IS NOT NULL) AS postcodes
    FROM places WHERE state IS NOT NULL AND spelling IS NOT NULL GROUP BY ALL
),
pairs AS (
    SELECT a.state, a.spelling AS spelling_a, b.spelling AS spelling_b, a.occurrences AS occurrences_a, b.occurrences AS occurrences_b,
           len(list_intersect(a.postcodes, b.postcodes)) AS shared_postcodes,
           -- DuckDB counts bytes, so every letter first becomes one byte.
           levenshtein(translate(a.spelling, 'áâãàéêíóôõúüç', '0123456789<>='), translate(b.spelling, 'áâãàéêíóôõúüç', '0123456789<>=')) AS edits
    FROM known a JOIN known b ON a.state = b.state AND a.spelling < b.spelling
)
SELECT state, spelling_a, spelling_b, CAST(edits AS INTEGER) AS edits, occurrences_a, occurrences_b, coalesce(shared_postcodes, 0) AS shared_postcodes
FROM pairs WHERE edits <= 2
