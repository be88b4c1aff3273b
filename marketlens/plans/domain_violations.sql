-- Failures of the value rules.
SELECT 'price_non_negative' AS rule, count(*) FILTER (WHERE price < 0) AS failures FROM order_items
UNION ALL SELECT 'freight_non_negative', count(*) FILTER (WHERE freight_value < 0) FROM order_items
UNION ALL SELECT 'payment_value_non_negative', count(*) FILTER (WHERE payment_value < 0) FROM order_payments
UNION ALL SELECT 'installments_non_negative', count(*) FILTER (WHERE payment_installments < 0) FROM order_payments
UNION ALL SELECT 'review_score_1_to_5', count(*) FILTER (WHERE NOT review_score BETWEEN 1 AND 5) FROM order_reviews
UNION ALL SELECT 'order_status_allowed', count(*) FILTER (WHERE lower(strip_accents(rtrim(order_status))) NOT IN
  ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved')) FROM shop_orders
