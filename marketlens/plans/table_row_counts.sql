-- Row count of every source table.
SELECT 'shop_orders' AS tbl, count(*) AS rows FROM shop_orders
UNION ALL
SELECT 'order_items' AS tbl, count(*) AS rows FROM order_items
UNION ALL
SELECT 'order_payments' AS tbl, count(*) AS rows FROM order_payments
UNION ALL
SELECT 'order_reviews' AS tbl, count(*) AS rows FROM order_reviews
UNION ALL
SELECT 'shop_customers' AS tbl, count(*) AS rows FROM shop_customers
UNION ALL
SELECT 'shop_sellers' AS tbl, count(*) AS rows FROM shop_sellers
UNION ALL
SELECT 'products' AS tbl, count(*) AS rows FROM products
UNION ALL
SELECT 'category_translation' AS tbl, count(*) AS rows FROM category_translation
UNION ALL
SELECT 'geolocation' AS tbl, count(*) AS rows FROM geolocation
UNION ALL
SELECT 'payments_staged' AS tbl, count(*) AS rows FROM payments_staged
