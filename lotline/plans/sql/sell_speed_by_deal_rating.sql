-- Share of listings still on the market after each day at which one ended, by first deal rating.
WITH s AS (SELECT DISTINCT * FROM listing_sightings),
v AS (
  SELECT *, date_trunc('week', fetched_at)::DATE AS week, string_split(car_name, ' ')[2] AS brand,
         CASE WHEN regexp_full_match(string_split(car_name, ' ')[1], '[+-]?[0-9]+') THEN TRY_CAST(string_split(car_name, ' ')[1] AS INTEGER) END AS year
  FROM (SELECT *, TRY_CAST(NULLIF(regexp_replace(price_text, '[^0-9]', '', 'g'), '') AS BIGINT) AS price,
                  TRY_CAST(NULLIF(regexp_replace(mileage_text, '[^0-9]', '', 'g'), '') AS BIGINT) AS mileage FROM s)
  WHERE car_name IS NOT NULL AND dealer IS NOT NULL AND price IS NOT NULL AND mileage IS NOT NULL
),
f AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY car_link ORDER BY fetched_at, sighting_id) = 1),
p AS (SELECT * FROM f WHERE brand <> '' AND year IS NOT NULL),
m AS (SELECT brand, year, quantile_cont(price, 0.5) AS median FROM p GROUP BY ALL),
r AS (
  SELECT car_link, CASE WHEN price <= 0.90 * median THEN 'great' WHEN price / median <= 0.97 THEN 'good' WHEN price / median <= 1.03 THEN 'fair' ELSE 'high' END AS rating
  FROM p JOIN m USING (brand, year) WHERE median <> 0
),
l AS (
  SELECT car_link, floor(epoch(max(fetched_at) - min(listed_at)) / 86400)::INTEGER AS age,
         max(fetched_at) < (SELECT max(fetched_at) FROM listing_sightings) - INTERVAL 7 DAY AS over
  FROM listing_sightings GROUP BY car_link
),
a AS (SELECT rating, age AS day, count(*) AS links, count(*) FILTER (over) AS ended FROM r JOIN l USING (car_link) GROUP BY ALL),
k AS (SELECT *, sum(links) OVER (PARTITION BY rating ORDER BY day DESC)::BIGINT AS at_risk FROM a)
SELECT rating, day, at_risk, ended, product(1 - ended / at_risk) OVER (PARTITION BY rating ORDER BY day) AS still_listed
FROM k WHERE ended > 0
