-- Products with the English category name and narrow measures.
WITH t AS (
  SELECT column1 AS n, column2 AS e FROM category_translation
  WHERE NOT (coalesce(lower(trim(column1)) = 'product_category_name', false)
             AND coalesce(lower(trim(column2)) = 'product_category_name_english', false))
), m AS (SELECT lower(strip_accents(rtrim(n))) AS k, arg_min(e, n) AS e FROM t GROUP BY 1)
SELECT p.product_id, p.product_category_name, m.e AS product_category_name_english,
       CAST(CASE WHEN product_name_lenght BETWEEN -32768 AND 32767 THEN product_name_lenght END AS SMALLINT) AS product_name_lenght,
       CAST(CASE WHEN product_description_lenght BETWEEN -32768 AND 32767 THEN product_description_lenght END AS SMALLINT) AS product_description_lenght,
       CAST(CASE WHEN product_photos_qty BETWEEN 0 AND 255 THEN product_photos_qty END AS SMALLINT) AS product_photos_qty,
       product_weight_g,
       CAST(CASE WHEN product_length_cm BETWEEN -32768 AND 32767 THEN product_length_cm END AS SMALLINT) AS product_length_cm,
       CAST(CASE WHEN product_height_cm BETWEEN -32768 AND 32767 THEN product_height_cm END AS SMALLINT) AS product_height_cm,
       CAST(CASE WHEN product_width_cm BETWEEN -32768 AND 32767 THEN product_width_cm END AS SMALLINT) AS product_width_cm
FROM products p LEFT JOIN m ON m.k = lower(strip_accents(rtrim(p.product_category_name)))
