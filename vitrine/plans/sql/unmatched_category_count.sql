-- Cleaned products still without an English category.
SELECT count(*) AS products, count(*) FILTER (WHERE product_category_name_english IS NULL) AS unmatched_products
FROM c_products
