-- Cleaned customers.
SELECT * FROM c_customers
