-- Orders whose items and payments disagree or have one side only.
WITH i AS (SELECT order_id, CAST(coalesce(sum(price + freight_value), 0) AS DECIMAL(23,2)) AS items_total FROM order_items GROUP BY 1),
p AS (SELECT order_id, CAST(sum(payment_value) AS DECIMAL(22,2)) AS payments_total FROM order_payments GROUP BY 1),
b AS (SELECT coalesce(i.order_id, p.order_id) AS order_id, i.items_total, p.payments_total FROM i FULL JOIN p ON i.order_id = p.order_id)
SELECT order_id, items_total, payments_total,
       CAST(CASE WHEN items_total IS NOT NULL AND payments_total IS NOT NULL THEN payments_total - items_total END AS DECIMAL(24,2)) AS gap,
       CASE WHEN items_total IS NOT NULL AND payments_total IS NOT NULL THEN 'gap'
            WHEN payments_total IS NULL THEN 'no_payments' ELSE 'no_items' END AS issue
FROM b
WHERE items_total IS NULL OR payments_total IS NULL OR abs(payments_total - items_total) > 0.01
