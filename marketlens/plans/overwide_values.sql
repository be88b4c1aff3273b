-- Text values too long for their declared width.
SELECT 'shop_orders' AS tbl, 'order_id' AS column_name, 50 AS max_width, count(*) FILTER (WHERE length(rtrim(order_id)) > 50) AS too_long FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS tbl, 'customer_id' AS column_name, 50 AS max_width, count(*) FILTER (WHERE length(rtrim(customer_id)) > 50) AS too_long FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS tbl, 'order_status' AS column_name, 20 AS max_width, count(*) FILTER (WHERE length(rtrim(order_status)) > 20) AS too_long FROM shop_orders
UNION ALL
SELECT 'order_payments' AS tbl, 'payment_type' AS column_name, 30 AS max_width, count(*) FILTER (WHERE length(rtrim(payment_type)) > 30) AS too_long FROM order_payments
UNION ALL
SELECT 'order_reviews' AS tbl, 'review_id' AS column_name, 50 AS max_width, count(*) FILTER (WHERE length(rtrim(review_id)) > 50) AS too_long FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS tbl, 'review_comment_title' AS column_name, 200 AS max_width, count(*) FILTER (WHERE length(rtrim(review_comment_title)) > 200) AS too_long FROM order_reviews
UNION ALL
SELECT 'shop_customers' AS tbl, 'customer_city' AS column_name, 100 AS max_width, count(*) FILTER (WHERE length(rtrim(customer_city)) > 100) AS too_long FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS tbl, 'customer_state' AS column_name, 2 AS max_width, count(*) FILTER (WHERE length(rtrim(customer_state)) > 2) AS too_long FROM shop_customers
UNION ALL
SELECT 'shop_sellers' AS tbl, 'seller_city' AS column_name, 100 AS max_width, count(*) FILTER (WHERE length(rtrim(seller_city)) > 100) AS too_long FROM shop_sellers
UNION ALL
SELECT 'shop_sellers' AS tbl, 'seller_state' AS column_name, 2 AS max_width, count(*) FILTER (WHERE length(rtrim(seller_state)) > 2) AS too_long FROM shop_sellers
UNION ALL
SELECT 'products' AS tbl, 'product_category_name' AS column_name, 100 AS max_width, count(*) FILTER (WHERE length(rtrim(product_category_name)) > 100) AS too_long FROM products
UNION ALL
SELECT 'geolocation' AS tbl, 'geolocation_city' AS column_name, 100 AS max_width, count(*) FILTER (WHERE length(rtrim(geolocation_city)) > 100) AS too_long FROM geolocation
UNION ALL
SELECT 'geolocation' AS tbl, 'geolocation_state' AS column_name, 2 AS max_width, count(*) FILTER (WHERE length(rtrim(geolocation_state)) > 2) AS too_long FROM geolocation
