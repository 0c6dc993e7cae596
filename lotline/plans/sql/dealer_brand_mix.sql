-- Brands per seller with their share of the seller's current listings.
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
f AS (
  SELECT *, string_split(car_name, ' ')[2] AS brand, CASE WHEN regexp_full_match(string_split(car_name, ' ')[1], '[+-]?[0-9]+') THEN TRY_CAST(string_split(car_name, ' ')[1] AS INTEGER) END AS year, lower(regexp_replace(regexp_replace(dealer, '^[ \x{00A0}]+|[ \x{00A0}]+$', '', 'g'), '[ \x{00A0}]+', ' ', 'g')) AS name FROM st
),
c AS (SELECT name, CASE WHEN brand IS NULL OR brand = '' THEN 'unknown' ELSE brand END AS brand, count(*) AS listings
      FROM f GROUP BY ALL)
SELECT name, brand, listings, listings / sum(listings) OVER (PARTITION BY name) AS share FROM c
