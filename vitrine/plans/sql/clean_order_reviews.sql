-- Cleaned reviews.
SELECT * FROM c_reviews
