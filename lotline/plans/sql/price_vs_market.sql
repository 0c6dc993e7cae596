-- Each current listing's price against its brand-and-year median, with a rating.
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
p AS (SELECT * FROM f WHERE brand IS NOT NULL AND brand <> '' AND year IS NOT NULL),
m AS (SELECT brand, year, quantile_cont(price, 0.5) AS market_median FROM p GROUP BY brand, year),
r AS (SELECT p.car_link, p.brand, p.year, p.price, m.market_median,
             CASE WHEN m.market_median <> 0 THEN p.price / m.market_median END AS ratio
      FROM p JOIN m USING (brand, year))
SELECT *, CASE WHEN ratio <= 0.90 THEN 'great' WHEN ratio <= 0.97 THEN 'good'
               WHEN ratio <= 1.03 THEN 'fair' WHEN ratio IS NOT NULL THEN 'high' END AS rating
FROM r
