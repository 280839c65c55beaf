-- Cleaned payments (the order_payment table).
SELECT * FROM c_payments
