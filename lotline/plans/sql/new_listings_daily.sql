-- Listings first seen per day and brand.
WITH s AS (SELECT DISTINCT * FROM listing_sightings),
v AS (
  SELECT *, TRY_CAST(NULLIF(regexp_replace(price_text, '[^0-9]', '', 'g'), '') AS BIGINT) AS price, TRY_CAST(NULLIF(regexp_replace(mileage_text, '[^0-9]', '', 'g'), '') AS BIGINT) AS mileage
  FROM s
  WHERE car_name IS NOT NULL AND dealer IS NOT NULL
    AND coalesce(regexp_matches(price_text, '[0-9]'), false) AND coalesce(regexp_matches(mileage_text, '[0-9]'), false)
),
fst AS (
  SELECT * FROM v
  QUALIFY row_number() OVER (PARTITION BY car_link ORDER BY fetched_at ASC, sighting_id DESC) = 1
),
b AS (SELECT CAST(fetched_at AS DATE) AS day, string_split(car_name, ' ')[2] AS brand FROM fst)
SELECT day, brand, count(*) AS new_listings FROM b WHERE brand IS NOT NULL AND brand <> '' GROUP BY ALL
