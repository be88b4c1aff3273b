-- Sales days whose figures a staged batch changes.
WITH raw_orders AS (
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
without AS (
  SELECT CAST(o.order_purchase_timestamp AS DATE) AS purchase_date, count(DISTINCT o.order_id) AS orders, sum(i.price + i.freight_value) AS gross
  FROM raw_orders o JOIN raw_order_items i ON i.order_id = o.order_id
  WHERE lower(strip_accents(rtrim(order_status))) = 'delivered'
    AND NOT coalesce(order_approved_at < order_purchase_timestamp, false)
    AND NOT coalesce(order_delivered_carrier_date < order_approved_at, false)
    AND NOT coalesce(order_delivered_customer_date < order_delivered_carrier_date, false)
    AND NOT coalesce(order_delivered_customer_date < order_purchase_timestamp, false)
  GROUP BY 1
),
with_batch AS (
  SELECT CAST(o.order_purchase_timestamp AS DATE) AS purchase_date, count(DISTINCT o.order_id) AS orders, sum(i.price + i.freight_value) AS gross
  FROM all_orders o JOIN all_order_items i ON i.order_id = o.order_id
  WHERE lower(strip_accents(rtrim(order_status))) = 'delivered'
    AND NOT coalesce(order_approved_at < order_purchase_timestamp, false)
    AND NOT coalesce(order_delivered_carrier_date < order_approved_at, false)
    AND NOT coalesce(order_delivered_customer_date < order_delivered_carrier_date, false)
    AND NOT coalesce(order_delivered_customer_date < order_purchase_timestamp, false)
  GROUP BY 1
)
SELECT purchase_date,
       coalesce(a.orders, 0) AS orders_before, coalesce(b.orders, 0) AS orders_after,
       CAST(coalesce(a.gross, 0) AS DECIMAL(23,2)) AS gross_before, CAST(coalesce(b.gross, 0) AS DECIMAL(23,2)) AS gross_after
FROM without a FULL JOIN with_batch b USING (purchase_date)
WHERE coalesce(a.orders, 0) <> coalesce(b.orders, 0) OR coalesce(a.gross, 0) <> coalesce(b.gross, 0)
