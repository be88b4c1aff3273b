-- Raw and clean row counts per table and their difference.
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
clean_counts AS (
  SELECT 'orders' AS tbl, count(DISTINCT order_id) AS n FROM shop_orders
  UNION ALL SELECT 'order_items', count(*) FROM order_items
  UNION ALL SELECT 'payments', count(*) FROM order_payments
  UNION ALL SELECT 'reviews', count(*) FROM latest_reviews WHERE coalesce(length(rtrim(review_comment_title)) <= 200, true)
  UNION ALL SELECT 'customers', count(*) FROM shop_customers
  UNION ALL SELECT 'sellers', count(*) FROM shop_sellers
  UNION ALL SELECT 'products', count(*) FROM products
), raw_counts AS (
  SELECT 'orders' AS tbl, count(*) AS n FROM raw_orders
  UNION ALL SELECT 'order_items', count(*) FROM raw_items
  UNION ALL SELECT 'payments', count(*) FROM raw_payments
  UNION ALL SELECT 'reviews', count(*) FROM raw_reviews
  UNION ALL SELECT 'customers', count(DISTINCT customer_id) FROM raw_customers
  UNION ALL SELECT 'sellers', count(DISTINCT seller_id) FROM raw_sellers
  UNION ALL SELECT 'products', count(DISTINCT product_id) FROM raw_products
)
SELECT r.tbl, r.n AS raw_rows, c.n AS clean_rows, r.n - c.n AS diff FROM raw_counts r JOIN clean_counts c USING (tbl)
