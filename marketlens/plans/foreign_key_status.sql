-- Orphaned child rows and trust per relationship.
SELECT 'order_items.order_id' AS relationship, count(*) AS orphan_rows, CASE WHEN count(*) > 0 THEN 1 ELSE 0 END AS is_not_trusted FROM order_items
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'order_items.product_id' AS relationship, count(*) AS orphan_rows, CASE WHEN count(*) > 0 THEN 1 ELSE 0 END AS is_not_trusted FROM order_items
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'order_items.seller_id' AS relationship, count(*) AS orphan_rows, CASE WHEN count(*) > 0 THEN 1 ELSE 0 END AS is_not_trusted FROM order_items
WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM shop_sellers WHERE seller_id IS NOT NULL)
UNION ALL
SELECT 'order_payments.order_id' AS relationship, count(*) AS orphan_rows, CASE WHEN count(*) > 0 THEN 1 ELSE 0 END AS is_not_trusted FROM order_payments
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'order_reviews.order_id' AS relationship, count(*) AS orphan_rows, CASE WHEN count(*) > 0 THEN 1 ELSE 0 END AS is_not_trusted FROM order_reviews
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'shop_orders.customer_id' AS relationship, count(*) AS orphan_rows, CASE WHEN count(*) > 0 THEN 1 ELSE 0 END AS is_not_trusted FROM shop_orders
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)
