-- Repeated key values in each keyed source table.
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
