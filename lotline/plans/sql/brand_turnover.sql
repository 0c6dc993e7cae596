-- Per brand: listings, ended listings and their median days on market.
WITH s AS (SELECT DISTINCT * FROM listing_sightings),
v AS (
  SELECT *, TRY_CAST(NULLIF(regexp_replace(price_text, '[^0-9]', '', 'g'), '') AS BIGINT) AS price, TRY_CAST(NULLIF(regexp_replace(mileage_text, '[^0-9]', '', 'g'), '') AS BIGINT) AS mileage
  FROM s
  WHERE car_name IS NOT NULL AND dealer IS NOT NULL
    AND coalesce(regexp_matches(price_text, '[0-9]'), false) AND coalesce(regexp_matches(mileage_text, '[0-9]'), false)
),
st AS (
  SELECT * FROM v
  QUALIFY row_number() OVER (PARTITION BY car_link ORDER BY fetched_at DESC, sighting_id DESC) = 1
),
e AS (SELECT max(fetched_at) AS end_ts FROM listing_sightings),
l AS (SELECT car_link, max(fetched_at) AS last_seen, min(listed_at) AS listed_at FROM listing_sightings GROUP BY car_link),
j AS (
  SELECT string_split(st.car_name, ' ')[2] AS k, l.last_seen < e.end_ts - INTERVAL 7 DAY AS ended,
         (epoch_us(l.last_seen) - epoch_us(l.listed_at)) / 1000000.0 / 86400.0 AS days
  FROM st JOIN l USING (car_link) CROSS JOIN e
)
SELECT k AS brand, count(*) AS listings, count_if(ended) AS ended,
       quantile_cont(CASE WHEN ended THEN days END, 0.5) AS median_days
FROM j WHERE k IS NOT NULL AND k <> '' GROUP BY k
