-- One row per zip prefix, city and state with mean coordinates.
WITH g AS (SELECT geolocation_zip_code_prefix AS z, lower(strip_accents(rtrim(geolocation_city))) AS ck, lower(strip_accents(rtrim(geolocation_state))) AS sk,
                  rtrim(geolocation_city) AS c, rtrim(geolocation_state) AS s, geolocation_lat, geolocation_lng FROM geolocation),
cl AS (SELECT z, ck, sk, c, count(*) AS n FROM g WHERE c IS NOT NULL GROUP BY ALL),
sl AS (SELECT z, ck, sk, s, count(*) AS n FROM g WHERE s IS NOT NULL GROUP BY ALL),
cb AS (SELECT z, ck, sk, first(c ORDER BY n DESC, c) AS c FROM cl GROUP BY ALL),
sb AS (SELECT z, ck, sk, first(s ORDER BY n DESC, s) AS s FROM sl GROUP BY ALL),
m AS (SELECT z, ck, sk, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng FROM g GROUP BY ALL)
SELECT m.z AS geolocation_zip_code_prefix, cb.c AS geolocation_city, sb.s AS geolocation_state,
       m.lat AS geolocation_lat, m.lng AS geolocation_lng
FROM m
LEFT JOIN cb ON cb.z = m.z AND cb.ck IS NOT DISTINCT FROM m.ck AND cb.sk IS NOT DISTINCT FROM m.sk
LEFT JOIN sb ON sb.z = m.z AND sb.ck IS NOT DISTINCT FROM m.ck AND sb.sk IS NOT DISTINCT FROM m.sk
