-- Customers and buyers per city and state, spelling variants merged.
WITH g AS (SELECT lower(strip_accents(rtrim(customer_city))) AS ck, lower(strip_accents(rtrim(customer_state))) AS sk,
                  rtrim(customer_city) AS c, rtrim(customer_state) AS s, customer_unique_id FROM shop_customers),
cl AS (SELECT ck, sk, c, count(*) AS n FROM g WHERE c IS NOT NULL GROUP BY ALL),
sl AS (SELECT ck, sk, s, count(*) AS n FROM g WHERE s IS NOT NULL GROUP BY ALL),
cb AS (SELECT ck, sk, first(c ORDER BY n DESC, c) AS c FROM cl GROUP BY ALL),
sb AS (SELECT ck, sk, first(s ORDER BY n DESC, s) AS s FROM sl GROUP BY ALL),
m AS (SELECT ck, sk, count(*) AS customers, count(DISTINCT customer_unique_id) AS buyers FROM g GROUP BY ALL)
SELECT cb.c AS customer_city, sb.s AS customer_state, m.customers, m.buyers
FROM m
LEFT JOIN cb ON cb.ck IS NOT DISTINCT FROM m.ck AND cb.sk IS NOT DISTINCT FROM m.sk
LEFT JOIN sb ON sb.ck IS NOT DISTINCT FROM m.ck AND sb.sk IS NOT DISTINCT FROM m.sk
