-- Child references whose parent row does not exist.
SELECT 'order_items.order_id' AS relationship, order_id AS missing_id, count(*) AS child_rows FROM order_items
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) GROUP BY order_id
UNION ALL
SELECT 'order_items.product_id' AS relationship, product_id AS missing_id, count(*) AS child_rows FROM order_items
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) GROUP BY product_id
UNION ALL
SELECT 'order_items.seller_id' AS relationship, seller_id AS missing_id, count(*) AS child_rows FROM order_items
WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM shop_sellers WHERE seller_id IS NOT NULL) GROUP BY seller_id
UNION ALL
SELECT 'order_payments.order_id' AS relationship, order_id AS missing_id, count(*) AS child_rows FROM order_payments
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) GROUP BY order_id
UNION ALL
SELECT 'order_reviews.order_id' AS relationship, order_id AS missing_id, count(*) AS child_rows FROM order_reviews
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) GROUP BY order_id
UNION ALL
SELECT 'shop_orders.customer_id' AS relationship, customer_id AS missing_id, count(*) AS child_rows FROM shop_orders
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL) GROUP BY customer_id
