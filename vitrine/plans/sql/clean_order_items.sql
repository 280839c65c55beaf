-- Cleaned order items.
SELECT * FROM c_items
