-- Raw payments after loading the staged batch insert-only.
WITH raw_orders AS (
  SELECT DISTINCT * FROM shop_orders
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_status IS NOT NULL
    AND order_purchase_timestamp IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
    AND coalesce(length(rtrim(order_id)) <= 50, true) AND coalesce(length(rtrim(customer_id)) <= 50, true) AND coalesce(length(rtrim(order_status)) <= 20, true)
), raw_items AS (
  SELECT DISTINCT * FROM order_items
  WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL
    AND price IS NOT NULL AND freight_value IS NOT NULL
    AND coalesce(length(rtrim(order_id)) <= 50, true) AND coalesce(length(rtrim(product_id)) <= 50, true) AND coalesce(length(rtrim(seller_id)) <= 50, true)
), raw_payments AS (
  SELECT DISTINCT * FROM order_payments
  WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL AND payment_type IS NOT NULL
    AND payment_installments IS NOT NULL AND payment_value IS NOT NULL
    AND coalesce(length(rtrim(order_id)) <= 50, true) AND coalesce(length(rtrim(payment_type)) <= 30, true)
), latest_reviews AS (
  SELECT * FROM order_reviews
  QUALIFY row_number() OVER (PARTITION BY review_id
                             ORDER BY review_answer_timestamp DESC NULLS LAST, review_creation_date DESC NULLS LAST,
                                      review_score DESC NULLS LAST, order_id ASC NULLS LAST,
                                      review_comment_title ASC NULLS FIRST, review_comment_message ASC NULLS FIRST) = 1
), raw_reviews AS (
  SELECT * FROM latest_reviews
  WHERE review_id IS NOT NULL AND order_id IS NOT NULL AND review_score IS NOT NULL
    AND coalesce(length(rtrim(review_id)) <= 50, true) AND coalesce(length(rtrim(order_id)) <= 50, true) AND coalesce(length(rtrim(review_comment_title)) <= 200, true)
), raw_customers AS (
  SELECT * FROM shop_customers
  WHERE customer_id IS NOT NULL AND coalesce(length(rtrim(customer_id)) <= 50, true) AND coalesce(length(rtrim(customer_unique_id)) <= 50, true)
    AND coalesce(length(rtrim(customer_city)) <= 100, true) AND coalesce(length(rtrim(customer_state)) <= 10, true)
), raw_sellers AS (
  SELECT * FROM shop_sellers
  WHERE seller_id IS NOT NULL AND coalesce(length(rtrim(seller_id)) <= 50, true) AND coalesce(length(rtrim(seller_city)) <= 100, true) AND coalesce(length(rtrim(seller_state)) <= 10, true)
), raw_products AS (
  SELECT * FROM products WHERE product_id IS NOT NULL AND coalesce(length(rtrim(product_id)) <= 50, true) AND coalesce(length(rtrim(product_category_name)) <= 100, true)
), raw_translation AS (
  SELECT column1 AS product_category_name, column2 AS product_category_name_english FROM category_translation
  WHERE NOT (coalesce(lower(trim(column1)) = 'product_category_name', false) AND coalesce(lower(trim(column2)) = 'product_category_name_english', false)) AND column1 IS NOT NULL AND column2 IS NOT NULL AND coalesce(length(rtrim(column1)) <= 100, true) AND coalesce(length(rtrim(column2)) <= 100, true)
), raw_geolocation AS (
  SELECT * FROM geolocation
  WHERE geolocation_zip_code_prefix IS NOT NULL AND coalesce(length(rtrim(geolocation_city)) <= 100, true) AND coalesce(length(rtrim(geolocation_state)) <= 10, true)
),
s AS (
  SELECT row_number() OVER () AS arrival,
         CASE WHEN trim(order_id) <> '' THEN trim(order_id) END AS order_id,
         CASE WHEN trim(payment_sequential) <> '' THEN trim(payment_sequential) END AS payment_sequential,
         CASE WHEN trim(payment_type) <> '' THEN trim(payment_type) END AS payment_type,
         CASE WHEN trim(payment_installments) <> '' THEN trim(payment_installments) END AS payment_installments,
         CASE WHEN trim(payment_value) <> '' THEN trim(payment_value) END AS payment_value
  FROM payments_staged
), t AS (
  SELECT * FROM s
  WHERE NOT (coalesce(lower(order_id) = 'order_id', false) AND coalesce(lower(payment_sequential) = 'payment_sequential', false)
             AND coalesce(lower(payment_type) = 'payment_type', false)
             AND coalesce(lower(payment_installments) = 'payment_installments', false)
             AND coalesce(lower(payment_value) = 'payment_value', false))
), p AS (
  SELECT arrival, order_id,
         CASE WHEN regexp_full_match(payment_sequential, '[+-]?[0-9]+') THEN TRY_CAST(payment_sequential AS INTEGER) END AS payment_sequential,
         payment_type,
         CASE WHEN regexp_full_match(payment_installments, '[+-]?[0-9]+') THEN TRY_CAST(payment_installments AS INTEGER) END AS payment_installments,
         CASE WHEN regexp_full_match(replace(payment_value, ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
              THEN TRY_CAST(replace(payment_value, ',', '.') AS DECIMAL(12,2)) END AS payment_value
  FROM t
), c AS (
  SELECT *, CASE WHEN order_id IS NULL THEN 'null:order_id'
                 WHEN length(rtrim(order_id)) > 50 THEN 'width:order_id'
                 WHEN payment_sequential IS NULL THEN 'null:payment_sequential'
                 WHEN payment_type IS NULL THEN 'null:payment_type'
                 WHEN length(rtrim(payment_type)) > 30 THEN 'width:payment_type'
                 WHEN payment_installments IS NULL THEN 'null:payment_installments'
                 WHEN payment_value IS NULL THEN 'null:payment_value' END AS reject_reason
  FROM p
),
fresh AS (
  SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value FROM c
  WHERE reject_reason IS NULL
    AND NOT EXISTS (SELECT 1 FROM raw_payments r WHERE r.order_id = c.order_id AND r.payment_sequential = c.payment_sequential)
  QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY arrival) = 1
)
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value FROM raw_payments
UNION ALL SELECT * FROM fresh
