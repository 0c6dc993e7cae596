-- Weekly median price per brand, each listing's last valid price of the week.
WITH s AS (SELECT DISTINCT * FROM listing_sightings),
v AS (
  SELECT *, TRY_CAST(NULLIF(regexp_replace(price_text, '[^0-9]', '', 'g'), '') AS BIGINT) AS price, TRY_CAST(NULLIF(regexp_replace(mileage_text, '[^0-9]', '', 'g'), '') AS BIGINT) AS mileage
  FROM s
  WHERE car_name IS NOT NULL AND dealer IS NOT NULL
    AND coalesce(regexp_matches(price_text, '[0-9]'), false) AND coalesce(regexp_matches(mileage_text, '[0-9]'), false)
),
w AS (
  SELECT *, CAST(date_trunc('week', CAST(fetched_at AS DATE)) AS DATE) AS week FROM v
  QUALIFY row_number() OVER (PARTITION BY car_link, CAST(date_trunc('week', CAST(fetched_at AS DATE)) AS DATE) ORDER BY fetched_at DESC, sighting_id DESC) = 1
),
b AS (SELECT *, string_split(car_name, ' ')[2] AS brand FROM w)
SELECT brand, week, count(*) AS listings, quantile_cont(price, 0.5) AS median_price
FROM b WHERE brand IS NOT NULL AND brand <> '' GROUP BY brand, week
