-- Repeated translated names that products use.
, rep AS (
    SELECT product_category_name, count(*) AS translation_rows FROM c_translation
    GROUP BY 1 HAVING count(*) > 1
),
used AS (SELECT product_category_name, count(*) AS product_rows FROM c_products_filled GROUP BY 1)
SELECT product_category_name, translation_rows, product_rows FROM rep JOIN used USING (product_category_name)
