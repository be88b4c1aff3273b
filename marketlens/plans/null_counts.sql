-- NULLs in every key and required column.
SELECT 'shop_orders' AS tbl, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS tbl, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS tbl, 'order_status' AS column_name, count(*) FILTER (WHERE order_status IS NULL) AS null_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS tbl, 'order_purchase_timestamp' AS column_name, count(*) FILTER (WHERE order_purchase_timestamp IS NULL) AS null_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS tbl, 'order_estimated_delivery_date' AS column_name, count(*) FILTER (WHERE order_estimated_delivery_date IS NULL) AS null_count FROM shop_orders
UNION ALL
SELECT 'order_items' AS tbl, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_count FROM order_items
UNION ALL
SELECT 'order_items' AS tbl, 'order_item_id' AS column_name, count(*) FILTER (WHERE order_item_id IS NULL) AS null_count FROM order_items
UNION ALL
SELECT 'order_items' AS tbl, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS null_count FROM order_items
UNION ALL
SELECT 'order_items' AS tbl, 'seller_id' AS column_name, count(*) FILTER (WHERE seller_id IS NULL) AS null_count FROM order_items
UNION ALL
SELECT 'order_items' AS tbl, 'price' AS column_name, count(*) FILTER (WHERE price IS NULL) AS null_count FROM order_items
UNION ALL
SELECT 'order_items' AS tbl, 'freight_value' AS column_name, count(*) FILTER (WHERE freight_value IS NULL) AS null_count FROM order_items
UNION ALL
SELECT 'order_payments' AS tbl, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_count FROM order_payments
UNION ALL
SELECT 'order_payments' AS tbl, 'payment_sequential' AS column_name, count(*) FILTER (WHERE payment_sequential IS NULL) AS null_count FROM order_payments
UNION ALL
SELECT 'order_payments' AS tbl, 'payment_type' AS column_name, count(*) FILTER (WHERE payment_type IS NULL) AS null_count FROM order_payments
UNION ALL
SELECT 'order_payments' AS tbl, 'payment_installments' AS column_name, count(*) FILTER (WHERE payment_installments IS NULL) AS null_count FROM order_payments
UNION ALL
SELECT 'order_payments' AS tbl, 'payment_value' AS column_name, count(*) FILTER (WHERE payment_value IS NULL) AS null_count FROM order_payments
UNION ALL
SELECT 'order_reviews' AS tbl, 'review_id' AS column_name, count(*) FILTER (WHERE review_id IS NULL) AS null_count FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS tbl, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_count FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS tbl, 'review_score' AS column_name, count(*) FILTER (WHERE review_score IS NULL) AS null_count FROM order_reviews
UNION ALL
SELECT 'shop_customers' AS tbl, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_count FROM shop_customers
UNION ALL
SELECT 'shop_sellers' AS tbl, 'seller_id' AS column_name, count(*) FILTER (WHERE seller_id IS NULL) AS null_count FROM shop_sellers
UNION ALL
SELECT 'products' AS tbl, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS null_count FROM products
UNION ALL
SELECT 'category_translation' AS tbl, 'column1' AS column_name, count(*) FILTER (WHERE column1 IS NULL) AS null_count FROM category_translation
UNION ALL
SELECT 'category_translation' AS tbl, 'column2' AS column_name, count(*) FILTER (WHERE column2 IS NULL) AS null_count FROM category_translation
UNION ALL
SELECT 'geolocation' AS tbl, 'geolocation_zip_code_prefix' AS column_name, count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL) AS null_count FROM geolocation
UNION ALL
SELECT 'geolocation' AS tbl, 'geolocation_city' AS column_name, count(*) FILTER (WHERE geolocation_city IS NULL) AS null_count FROM geolocation
UNION ALL
SELECT 'geolocation' AS tbl, 'geolocation_state' AS column_name, count(*) FILTER (WHERE geolocation_state IS NULL) AS null_count FROM geolocation
