-- Filled product categories absent from the raw translation table.
SELECT DISTINCT product_category_name FROM c_products_filled
WHERE product_category_name NOT IN (SELECT product_category_name FROM category_translation)
ORDER BY 1
