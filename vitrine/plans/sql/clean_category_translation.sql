-- Category translations plus the manual rows.
SELECT * FROM c_translation
