-- Geometric mean of price over market price per band of the rating that the seller had in that week.
WITH s AS (SELECT DISTINCT * FROM listing_sightings),
v AS (
  SELECT *, date_trunc('week', fetched_at)::DATE AS week, string_split(car_name, ' ')[2] AS brand,
         CASE WHEN regexp_full_match(string_split(car_name, ' ')[1], '[+-]?[0-9]+') THEN TRY_CAST(string_split(car_name, ' ')[1] AS INTEGER) END AS year
  FROM (SELECT *, TRY_CAST(NULLIF(regexp_replace(price_text, '[^0-9]', '', 'g'), '') AS BIGINT) AS price,
                  TRY_CAST(NULLIF(regexp_replace(mileage_text, '[^0-9]', '', 'g'), '') AS BIGINT) AS mileage FROM s)
  WHERE car_name IS NOT NULL AND dealer IS NOT NULL AND price IS NOT NULL AND mileage IS NOT NULL
),
w AS (
  SELECT *, lower(regexp_replace(regexp_replace(dealer, '^[ \x{00A0}]+|[ \x{00A0}]+$', '', 'g'), '[ \x{00A0}]+', ' ', 'g')) AS name
  FROM v QUALIFY row_number() OVER (PARTITION BY car_link, week ORDER BY fetched_at DESC, sighting_id DESC) = 1
),
p AS (SELECT * FROM w WHERE brand <> '' AND year IS NOT NULL),
m AS (SELECT week, brand, year, quantile_cont(price, 0.5) AS market FROM p GROUP BY ALL),
d AS (
  SELECT *, CASE WHEN regexp_full_match(trim(score_text), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(score_text) AS DOUBLE) END AS score
  FROM dealer_records
),
r AS (
  SELECT * FROM (
    SELECT * FROM d
    QUALIFY row_number() OVER (PARTITION BY link, snapshot_date ORDER BY fetched_at DESC, title ASC, score IS NULL, score_text NULLS LAST, amenities, dealer_type, distance_mi) = 1
  ) WHERE score IS NOT NULL
),
a AS (
  SELECT k.week, r.link, lower(regexp_replace(regexp_replace(r.title, '^[ \x{00A0}]+|[ \x{00A0}]+$', '', 'g'), '[ \x{00A0}]+', ' ', 'g')) AS name, floor(r.score * 2) / 2 AS band
  FROM (SELECT DISTINCT week FROM p) k JOIN r ON r.snapshot_date <= k.week
  QUALIFY row_number() OVER (PARTITION BY k.week, r.link ORDER BY r.snapshot_date DESC) = 1
)
SELECT band, count(DISTINCT link) AS dealers, count(*) AS offers, exp(avg(ln(price / market))) AS price_level
FROM p JOIN m USING (week, brand, year) JOIN a USING (week, name)
WHERE market <> 0 AND price > 0 AND name <> 'private seller' GROUP BY band
