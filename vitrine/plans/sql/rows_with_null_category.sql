-- Raw products without a category.
SELECT * FROM products WHERE product_category_name IS NULL
