-- Median of price over market price per seller and week, private sellers left out.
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
m AS (SELECT week, brand, year, quantile_cont(price, 0.5) AS market FROM p GROUP BY ALL)
SELECT week, name, count(*) AS listings, quantile_cont(price / market, 0.5) AS position
FROM p JOIN m USING (week, brand, year) WHERE market <> 0 AND name <> 'private seller' GROUP BY week, name
