-- What a staged batch leaves in the four raw tables it is for.
WITH raw_customers AS (
  SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state FROM shop_customers
  WHERE NOT (customer_id IS NULL OR coalesce(length(rtrim(customer_id)) > 50, false) OR coalesce(length(rtrim(customer_unique_id)) > 50, false) OR coalesce(length(rtrim(customer_city)) > 100, false) OR coalesce(length(rtrim(customer_state)) > 10, false))
),
text_customers AS (
  SELECT row_number() OVER () AS arrival,
         CASE WHEN trim(customer_id) <> '' THEN trim(customer_id) END AS customer_id,
         CASE WHEN trim(customer_unique_id) <> '' THEN trim(customer_unique_id) END AS customer_unique_id,
         CASE WHEN trim(customer_zip_code_prefix) <> '' THEN trim(customer_zip_code_prefix) END AS customer_zip_code_prefix,
         CASE WHEN trim(customer_city) <> '' THEN trim(customer_city) END AS customer_city,
         CASE WHEN trim(customer_state) <> '' THEN trim(customer_state) END AS customer_state
  FROM customers_staged
),
staged_customers AS (
  SELECT arrival, customer_id,
         customer_unique_id,
         CASE WHEN regexp_full_match(customer_zip_code_prefix, '[+-]?[0-9]+') THEN TRY_CAST(customer_zip_code_prefix AS INTEGER) END AS customer_zip_code_prefix,
         customer_city,
         customer_state
  FROM text_customers WHERE coalesce(lower(customer_id) <> 'customer_id', true)
),
judged_customers AS (
  SELECT *, customer_id IS NULL OR coalesce(length(rtrim(customer_id)) > 50, false) OR coalesce(length(rtrim(customer_unique_id)) > 50, false) OR coalesce(length(rtrim(customer_city)) > 100, false) OR coalesce(length(rtrim(customer_state)) > 10, false) AS rejected
  FROM staged_customers
),
new_customers AS (
  SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state FROM judged_customers j
  WHERE NOT rejected AND NOT EXISTS (SELECT 1 FROM raw_customers r WHERE r.customer_id = j.customer_id)
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY arrival) = 1
),
all_customers AS (SELECT * FROM raw_customers UNION ALL SELECT * FROM new_customers),
raw_orders AS (
  SELECT DISTINCT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date FROM shop_orders
  WHERE NOT (order_id IS NULL OR customer_id IS NULL OR order_status IS NULL OR order_purchase_timestamp IS NULL OR order_estimated_delivery_date IS NULL OR coalesce(length(rtrim(order_id)) > 50, false) OR coalesce(length(rtrim(customer_id)) > 50, false) OR coalesce(length(rtrim(order_status)) > 20, false))
),
text_orders AS (
  SELECT row_number() OVER () AS arrival,
         CASE WHEN trim(order_id) <> '' THEN trim(order_id) END AS order_id,
         CASE WHEN trim(customer_id) <> '' THEN trim(customer_id) END AS customer_id,
         CASE WHEN trim(order_status) <> '' THEN trim(order_status) END AS order_status,
         CASE WHEN trim(order_purchase_timestamp) <> '' THEN trim(order_purchase_timestamp) END AS order_purchase_timestamp,
         CASE WHEN trim(order_approved_at) <> '' THEN trim(order_approved_at) END AS order_approved_at,
         CASE WHEN trim(order_delivered_carrier_date) <> '' THEN trim(order_delivered_carrier_date) END AS order_delivered_carrier_date,
         CASE WHEN trim(order_delivered_customer_date) <> '' THEN trim(order_delivered_customer_date) END AS order_delivered_customer_date,
         CASE WHEN trim(order_estimated_delivery_date) <> '' THEN trim(order_estimated_delivery_date) END AS order_estimated_delivery_date
  FROM orders_staged
),
staged_orders AS (
  SELECT arrival, order_id,
         customer_id,
         order_status,
         CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(order_purchase_timestamp AS TIMESTAMP) END AS order_purchase_timestamp,
         CASE WHEN regexp_full_match(order_approved_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(order_approved_at AS TIMESTAMP) END AS order_approved_at,
         CASE WHEN regexp_full_match(order_delivered_carrier_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(order_delivered_carrier_date AS TIMESTAMP) END AS order_delivered_carrier_date,
         CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(order_delivered_customer_date AS TIMESTAMP) END AS order_delivered_customer_date,
         CAST(CASE WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(order_estimated_delivery_date AS TIMESTAMP) END AS DATE) AS order_estimated_delivery_date
  FROM text_orders WHERE coalesce(lower(order_id) <> 'order_id', true)
),
judged_orders AS (
  SELECT *, order_id IS NULL OR customer_id IS NULL OR order_status IS NULL OR order_purchase_timestamp IS NULL OR order_estimated_delivery_date IS NULL OR coalesce(length(rtrim(order_id)) > 50, false) OR coalesce(length(rtrim(customer_id)) > 50, false) OR coalesce(length(rtrim(order_status)) > 20, false) AS rejected
  FROM staged_orders
),
new_orders AS (
  SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date FROM judged_orders j
  WHERE NOT rejected AND NOT EXISTS (SELECT 1 FROM raw_orders r WHERE r.order_id = j.order_id)
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrival) = 1
),
all_orders AS (SELECT * FROM raw_orders UNION ALL SELECT * FROM new_orders),
raw_order_items AS (
  SELECT DISTINCT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value FROM order_items
  WHERE NOT (order_id IS NULL OR order_item_id IS NULL OR product_id IS NULL OR seller_id IS NULL OR price IS NULL OR freight_value IS NULL OR coalesce(length(rtrim(order_id)) > 50, false) OR coalesce(length(rtrim(product_id)) > 50, false) OR coalesce(length(rtrim(seller_id)) > 50, false))
),
text_order_items AS (
  SELECT row_number() OVER () AS arrival,
         CASE WHEN trim(order_id) <> '' THEN trim(order_id) END AS order_id,
         CASE WHEN trim(order_item_id) <> '' THEN trim(order_item_id) END AS order_item_id,
         CASE WHEN trim(product_id) <> '' THEN trim(product_id) END AS product_id,
         CASE WHEN trim(seller_id) <> '' THEN trim(seller_id) END AS seller_id,
         CASE WHEN trim(shipping_limit_date) <> '' THEN trim(shipping_limit_date) END AS shipping_limit_date,
         CASE WHEN trim(price) <> '' THEN trim(price) END AS price,
         CASE WHEN trim(freight_value) <> '' THEN trim(freight_value) END AS freight_value
  FROM items_staged
),
staged_order_items AS (
  SELECT arrival, order_id,
         CASE WHEN regexp_full_match(order_item_id, '[+-]?[0-9]+') THEN TRY_CAST(order_item_id AS INTEGER) END AS order_item_id,
         product_id,
         seller_id,
         CASE WHEN regexp_full_match(shipping_limit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(shipping_limit_date AS TIMESTAMP) END AS shipping_limit_date,
         CASE WHEN regexp_full_match(replace(price, ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(price, ',', '.') AS DECIMAL(12,2)) END AS price,
         CASE WHEN regexp_full_match(replace(freight_value, ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(freight_value, ',', '.') AS DECIMAL(12,2)) END AS freight_value
  FROM text_order_items WHERE coalesce(lower(order_id) <> 'order_id', true)
),
judged_order_items AS (
  SELECT *, order_id IS NULL OR order_item_id IS NULL OR product_id IS NULL OR seller_id IS NULL OR price IS NULL OR freight_value IS NULL OR coalesce(length(rtrim(order_id)) > 50, false) OR coalesce(length(rtrim(product_id)) > 50, false) OR coalesce(length(rtrim(seller_id)) > 50, false) AS rejected
  FROM staged_order_items
),
new_order_items AS (
  SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value FROM judged_order_items j
  WHERE NOT rejected AND NOT EXISTS (SELECT 1 FROM raw_order_items r WHERE r.order_id = j.order_id AND r.order_item_id = j.order_item_id)
  QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY arrival) = 1
),
all_order_items AS (SELECT * FROM raw_order_items UNION ALL SELECT * FROM new_order_items),
raw_payments AS (
  SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments, payment_value FROM order_payments
  WHERE NOT (order_id IS NULL OR payment_sequential IS NULL OR payment_type IS NULL OR payment_installments IS NULL OR payment_value IS NULL OR coalesce(length(rtrim(order_id)) > 50, false) OR coalesce(length(rtrim(payment_type)) > 30, false))
),
text_payments AS (
  SELECT row_number() OVER () AS arrival,
         CASE WHEN trim(order_id) <> '' THEN trim(order_id) END AS order_id,
         CASE WHEN trim(payment_sequential) <> '' THEN trim(payment_sequential) END AS payment_sequential,
         CASE WHEN trim(payment_type) <> '' THEN trim(payment_type) END AS payment_type,
         CASE WHEN trim(payment_installments) <> '' THEN trim(payment_installments) END AS payment_installments,
         CASE WHEN trim(payment_value) <> '' THEN trim(payment_value) END AS payment_value
  FROM payments_staged
),
staged_payments AS (
  SELECT arrival, order_id,
         CASE WHEN regexp_full_match(payment_sequential, '[+-]?[0-9]+') THEN TRY_CAST(payment_sequential AS INTEGER) END AS payment_sequential,
         payment_type,
         CASE WHEN regexp_full_match(payment_installments, '[+-]?[0-9]+') THEN TRY_CAST(payment_installments AS INTEGER) END AS payment_installments,
         CASE WHEN regexp_full_match(replace(payment_value, ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(replace(payment_value, ',', '.') AS DECIMAL(12,2)) END AS payment_value
  FROM text_payments WHERE coalesce(lower(order_id) <> 'order_id', true)
),
judged_payments AS (
  SELECT *, order_id IS NULL OR payment_sequential IS NULL OR payment_type IS NULL OR payment_installments IS NULL OR payment_value IS NULL OR coalesce(length(rtrim(order_id)) > 50, false) OR coalesce(length(rtrim(payment_type)) > 30, false) AS rejected
  FROM staged_payments
),
new_payments AS (
  SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value FROM judged_payments j
  WHERE NOT rejected AND NOT EXISTS (SELECT 1 FROM raw_payments r WHERE r.order_id = j.order_id AND r.payment_sequential = j.payment_sequential)
  QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY arrival) = 1
),
all_payments AS (SELECT * FROM raw_payments UNION ALL SELECT * FROM new_payments)
SELECT 'customers' AS tbl,
       (SELECT count(*) FROM judged_customers) AS staged_rows,
       (SELECT count(*) FROM judged_customers WHERE rejected) AS rejected_rows,
       (SELECT count(*) FROM new_customers) AS inserted_rows,
       (SELECT count(*) FROM all_customers) AS stored_rows,
       CAST(NULL AS DECIMAL(23,2)) AS money_total
UNION ALL
SELECT 'orders' AS tbl,
       (SELECT count(*) FROM judged_orders) AS staged_rows,
       (SELECT count(*) FROM judged_orders WHERE rejected) AS rejected_rows,
       (SELECT count(*) FROM new_orders) AS inserted_rows,
       (SELECT count(*) FROM all_orders) AS stored_rows,
       CAST(NULL AS DECIMAL(23,2)) AS money_total
UNION ALL
SELECT 'order_items' AS tbl,
       (SELECT count(*) FROM judged_order_items) AS staged_rows,
       (SELECT count(*) FROM judged_order_items WHERE rejected) AS rejected_rows,
       (SELECT count(*) FROM new_order_items) AS inserted_rows,
       (SELECT count(*) FROM all_order_items) AS stored_rows,
       (SELECT CAST(sum(price) + sum(freight_value) AS DECIMAL(23,2)) FROM all_order_items) AS money_total
UNION ALL
SELECT 'payments' AS tbl,
       (SELECT count(*) FROM judged_payments) AS staged_rows,
       (SELECT count(*) FROM judged_payments WHERE rejected) AS rejected_rows,
       (SELECT count(*) FROM new_payments) AS inserted_rows,
       (SELECT count(*) FROM all_payments) AS stored_rows,
       (SELECT CAST(sum(payment_value) AS DECIMAL(23,2)) FROM all_payments) AS money_total
