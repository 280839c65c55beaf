-- Orders with more than one payment numbered 1.
SELECT order_id, count(*) AS first_payment_rows,
       count(DISTINCT (payment_type, payment_installments, payment_value)) = 1 AS identical
FROM c_payments WHERE payment_sequential = 1
GROUP BY order_id HAVING count(*) > 1
