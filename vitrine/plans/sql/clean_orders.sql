-- Cleaned orders.
SELECT * FROM c_orders
