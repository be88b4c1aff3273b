-- The category translation with its real column names.
SELECT column1 AS product_category_name, column2 AS product_category_name_english FROM category_translation WHERE NOT (coalesce(lower(trim(column1)) = 'product_category_name', false) AND coalesce(lower(trim(column2)) = 'product_category_name_english', false))
