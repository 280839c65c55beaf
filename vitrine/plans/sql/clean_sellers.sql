-- Cleaned sellers.
SELECT * FROM c_sellers
