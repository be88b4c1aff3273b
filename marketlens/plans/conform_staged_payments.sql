-- Parsed staged payments flagged with the first broken rule.
WITH s AS (
  SELECT row_number() OVER () AS arrival,
         CASE WHEN trim(order_id) <> '' THEN trim(order_id) END AS order_id,
         CASE WHEN trim(payment_sequential) <> '' THEN trim(payment_sequential) END AS payment_sequential,
         CASE WHEN trim(payment_type) <> '' THEN trim(payment_type) END AS payment_type,
         CASE WHEN trim(payment_installments) <> '' THEN trim(payment_installments) END AS payment_installments,
         CASE WHEN trim(payment_value) <> '' THEN trim(payment_value) END AS payment_value
  FROM payments_staged
), t AS (
  SELECT * FROM s
  WHERE NOT (coalesce(lower(order_id) = 'order_id', false) AND coalesce(lower(payment_sequential) = 'payment_sequential', false)
             AND coalesce(lower(payment_type) = 'payment_type', false)
             AND coalesce(lower(payment_installments) = 'payment_installments', false)
             AND coalesce(lower(payment_value) = 'payment_value', false))
), p AS (
  SELECT arrival, order_id,
         CASE WHEN regexp_full_match(payment_sequential, '[+-]?[0-9]+') THEN TRY_CAST(payment_sequential AS INTEGER) END AS payment_sequential,
         payment_type,
         CASE WHEN regexp_full_match(payment_installments, '[+-]?[0-9]+') THEN TRY_CAST(payment_installments AS INTEGER) END AS payment_installments,
         CASE WHEN regexp_full_match(replace(payment_value, ',', '.'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
              THEN TRY_CAST(replace(payment_value, ',', '.') AS DECIMAL(12,2)) END AS payment_value
  FROM t
), c AS (
  SELECT *, CASE WHEN order_id IS NULL THEN 'null:order_id'
                 WHEN length(rtrim(order_id)) > 50 THEN 'width:order_id'
                 WHEN payment_sequential IS NULL THEN 'null:payment_sequential'
                 WHEN payment_type IS NULL THEN 'null:payment_type'
                 WHEN length(rtrim(payment_type)) > 30 THEN 'width:payment_type'
                 WHEN payment_installments IS NULL THEN 'null:payment_installments'
                 WHEN payment_value IS NULL THEN 'null:payment_value' END AS reject_reason
  FROM p
)
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value, reject_reason FROM c
