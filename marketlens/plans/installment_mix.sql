-- Payments and amount per payment type and installment count over valid orders.
WITH v AS (
  SELECT order_id FROM shop_orders
  WHERE NOT coalesce(order_approved_at < order_purchase_timestamp, false)
    AND NOT coalesce(order_delivered_carrier_date < order_approved_at, false)
    AND NOT coalesce(order_delivered_customer_date < order_delivered_carrier_date, false)
    AND NOT coalesce(order_delivered_customer_date < order_purchase_timestamp, false)
), p AS (
  SELECT coalesce(payment_type, 'unknown') AS t, payment_installments, payment_value FROM order_payments
  WHERE order_id IN (SELECT order_id FROM v)
), sp AS (SELECT lower(strip_accents(rtrim(t))) AS k, rtrim(t) AS s, count(*) AS n FROM p GROUP BY 1, 2),
lab AS (SELECT k, first(s ORDER BY n DESC, s) AS payment_type FROM sp GROUP BY k),
g AS (SELECT lower(strip_accents(rtrim(t))) AS k, payment_installments, count(*) AS payments, CAST(sum(payment_value) AS DECIMAL(22,2)) AS amount
      FROM p GROUP BY 1, 2),
tt AS (SELECT k, sum(payments) AS type_payments FROM g GROUP BY k)
SELECT lab.payment_type, g.payment_installments, g.payments, g.amount,
       CAST(CAST((2 * CAST(g.payments AS HUGEINT) * 10000 + tt.type_payments) // (2 * CAST(tt.type_payments AS HUGEINT)) AS DECIMAL(38,0)) / 100
            AS DECIMAL(6,2)) AS pct_of_type_payments
FROM g JOIN lab USING (k) JOIN tt USING (k)
