-- Frequencies of payment type, review score, order status and late flag.
SELECT 'payment_type' AS column_name, payment_type AS value, count(*) AS frequency
FROM c_payments WHERE payment_type IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'review_score', CAST(review_score AS VARCHAR), count(*) FROM c_reviews WHERE review_score IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'order_status', order_status, count(*) FROM c_orders WHERE order_status IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'is_late', CASE WHEN is_late THEN 'true' ELSE 'false' END, count(*) FROM c_orders WHERE is_late IS NOT NULL GROUP BY 2
