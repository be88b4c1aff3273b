-- Every deep check as a counted flag.
WITH k AS (
SELECT 'shop_orders' AS tbl, 'order_id' AS key_columns, count(*) FILTER (WHERE n > 1) AS duplicated_keys,
       CAST(coalesce(sum(n) - count(*), 0) AS BIGINT) AS surplus_rows
FROM (SELECT count(*) AS n FROM shop_orders WHERE order_id IS NOT NULL AND TRUE GROUP BY order_id)
UNION ALL
SELECT 'order_items' AS tbl, 'order_id, order_item_id' AS key_columns, count(*) FILTER (WHERE n > 1) AS duplicated_keys,
       CAST(coalesce(sum(n) - count(*), 0) AS BIGINT) AS surplus_rows
FROM (SELECT count(*) AS n FROM order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL AND TRUE GROUP BY order_id, order_item_id)
UNION ALL
SELECT 'order_payments' AS tbl, 'order_id, payment_sequential' AS key_columns, count(*) FILTER (WHERE n > 1) AS duplicated_keys,
       CAST(coalesce(sum(n) - count(*), 0) AS BIGINT) AS surplus_rows
FROM (SELECT count(*) AS n FROM order_payments WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL AND TRUE GROUP BY order_id, payment_sequential)
UNION ALL
SELECT 'order_reviews' AS tbl, 'review_id' AS key_columns, count(*) FILTER (WHERE n > 1) AS duplicated_keys,
       CAST(coalesce(sum(n) - count(*), 0) AS BIGINT) AS surplus_rows
FROM (SELECT count(*) AS n FROM order_reviews WHERE review_id IS NOT NULL AND TRUE GROUP BY review_id)
UNION ALL
SELECT 'shop_customers' AS tbl, 'customer_id' AS key_columns, count(*) FILTER (WHERE n > 1) AS duplicated_keys,
       CAST(coalesce(sum(n) - count(*), 0) AS BIGINT) AS surplus_rows
FROM (SELECT count(*) AS n FROM shop_customers WHERE customer_id IS NOT NULL AND TRUE GROUP BY customer_id)
UNION ALL
SELECT 'shop_sellers' AS tbl, 'seller_id' AS key_columns, count(*) FILTER (WHERE n > 1) AS duplicated_keys,
       CAST(coalesce(sum(n) - count(*), 0) AS BIGINT) AS surplus_rows
FROM (SELECT count(*) AS n FROM shop_sellers WHERE seller_id IS NOT NULL AND TRUE GROUP BY seller_id)
UNION ALL
SELECT 'products' AS tbl, 'product_id' AS key_columns, count(*) FILTER (WHERE n > 1) AS duplicated_keys,
       CAST(coalesce(sum(n) - count(*), 0) AS BIGINT) AS surplus_rows
FROM (SELECT count(*) AS n FROM products WHERE product_id IS NOT NULL AND TRUE GROUP BY product_id)
UNION ALL
SELECT 'category_translation' AS tbl, 'column1' AS key_columns, count(*) FILTER (WHERE n > 1) AS duplicated_keys,
       CAST(coalesce(sum(n) - count(*), 0) AS BIGINT) AS surplus_rows
FROM (SELECT count(*) AS n FROM category_translation WHERE column1 IS NOT NULL AND NOT (coalesce(lower(trim(column1)) = 'product_category_name', false) AND coalesce(lower(trim(column2)) = 'product_category_name_english', false)) GROUP BY column1)
), n AS (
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
), d AS (
SELECT 'price_non_negative' AS rule, count(*) FILTER (WHERE price < 0) AS failures FROM order_items
UNION ALL SELECT 'freight_non_negative', count(*) FILTER (WHERE freight_value < 0) FROM order_items
UNION ALL SELECT 'payment_value_non_negative', count(*) FILTER (WHERE payment_value < 0) FROM order_payments
UNION ALL SELECT 'installments_non_negative', count(*) FILTER (WHERE payment_installments < 0) FROM order_payments
UNION ALL SELECT 'review_score_1_to_5', count(*) FILTER (WHERE NOT review_score BETWEEN 1 AND 5) FROM order_reviews
UNION ALL SELECT 'order_status_allowed', count(*) FILTER (WHERE lower(strip_accents(rtrim(order_status))) NOT IN
  ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved')) FROM shop_orders
), r AS (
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
), t AS (
WITH o AS (SELECT DISTINCT order_id, order_purchase_timestamp, order_approved_at,
                  order_delivered_carrier_date, order_delivered_customer_date FROM shop_orders)
SELECT count(*) FILTER (WHERE order_approved_at < order_purchase_timestamp) AS t1,
       count(*) FILTER (WHERE order_delivered_carrier_date < order_approved_at) AS t2,
       count(*) FILTER (WHERE order_delivered_customer_date < order_delivered_carrier_date) AS t3,
       count(*) FILTER (WHERE order_delivered_customer_date < order_purchase_timestamp) AS t4,
       count(*) FILTER (WHERE order_approved_at < order_purchase_timestamp
                          OR order_delivered_carrier_date < order_purchase_timestamp
                          OR order_delivered_customer_date < order_purchase_timestamp) AS earlier_than_purchase
FROM o
), g AS (
WITH i AS (SELECT order_id, CAST(coalesce(sum(price + freight_value), 0) AS DECIMAL(23,2)) AS items_total FROM order_items GROUP BY 1),
p AS (SELECT order_id, CAST(sum(payment_value) AS DECIMAL(22,2)) AS payments_total FROM order_payments GROUP BY 1),
b AS (SELECT coalesce(i.order_id, p.order_id) AS order_id, i.items_total, p.payments_total FROM i FULL JOIN p ON i.order_id = p.order_id)
SELECT order_id, items_total, payments_total,
       CAST(CASE WHEN items_total IS NOT NULL AND payments_total IS NOT NULL THEN payments_total - items_total END AS DECIMAL(24,2)) AS gap,
       CASE WHEN items_total IS NOT NULL AND payments_total IS NOT NULL THEN 'gap'
            WHEN payments_total IS NULL THEN 'no_payments' ELSE 'no_items' END AS issue
FROM b
WHERE items_total IS NULL OR payments_total IS NULL OR abs(payments_total - items_total) > 0.01
)
SELECT 'keys' AS family, tbl AS item, duplicated_keys AS findings FROM k
UNION ALL SELECT 'nulls', tbl || '.' || column_name, null_count FROM n
UNION ALL SELECT 'domains', rule, failures FROM d
UNION ALL SELECT 'orphans', relationship, orphan_rows FROM r
UNION ALL SELECT 'time', 't1', t1 FROM t
UNION ALL SELECT 'time', 't2', t2 FROM t
UNION ALL SELECT 'time', 't3', t3 FROM t
UNION ALL SELECT 'time', 't4', t4 FROM t
UNION ALL SELECT 'time', 'earlier_than_purchase', earlier_than_purchase FROM t
UNION ALL SELECT 'economics', 'gap', count(*) FILTER (WHERE issue = 'gap') FROM g
UNION ALL SELECT 'economics', 'no_items', count(*) FILTER (WHERE issue = 'no_items') FROM g
UNION ALL SELECT 'economics', 'no_payments', count(*) FILTER (WHERE issue = 'no_payments') FROM g
