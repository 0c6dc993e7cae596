-- Listings priced beyond 1.5 interquartile ranges of their brand-and-year group.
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
q AS (SELECT brand, year, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3
      FROM p GROUP BY brand, year HAVING count(*) >= 4),
o AS (SELECT p.car_link, p.brand, p.year, p.price, q.q1, q.q3,
             CASE WHEN p.price < q.q1 - 1.5 * (q.q3 - q.q1) THEN 'low'
                  WHEN p.price > q.q3 + 1.5 * (q.q3 - q.q1) THEN 'high' END AS direction
      FROM p JOIN q USING (brand, year))
SELECT * FROM o WHERE direction IS NOT NULL
