-- The five listings of the same year, brand and model closest in mileage, by comparing every pair.
WITH s AS (SELECT DISTINCT * FROM listing_sightings),
v AS (
  SELECT *, date_trunc('week', fetched_at)::DATE AS week, string_split(car_name, ' ')[2] AS brand,
         CASE WHEN regexp_full_match(string_split(car_name, ' ')[1], '[+-]?[0-9]+') THEN TRY_CAST(string_split(car_name, ' ')[1] AS INTEGER) END AS year
  FROM (SELECT *, TRY_CAST(NULLIF(regexp_replace(price_text, '[^0-9]', '', 'g'), '') AS BIGINT) AS price,
                  TRY_CAST(NULLIF(regexp_replace(mileage_text, '[^0-9]', '', 'g'), '') AS BIGINT) AS mileage FROM s)
  WHERE car_name IS NOT NULL AND dealer IS NOT NULL AND price IS NOT NULL AND mileage IS NOT NULL
),
st AS (
  SELECT *, string_split(car_name, ' ')[1:3] AS model FROM v
  QUALIFY row_number() OVER (PARTITION BY car_link ORDER BY fetched_at DESC, sighting_id DESC) = 1
),
n AS (SELECT * FROM st WHERE len(model) = 3 AND NOT list_contains(model, ''))
SELECT a.car_link, row_number() OVER (PARTITION BY a.car_link ORDER BY abs(b.mileage - a.mileage), b.car_link)::INTEGER AS rank,
       b.car_link AS comparable_link, b.mileage - a.mileage AS mileage_diff, b.price AS comparable_price
FROM n AS a JOIN n AS b ON a.model = b.model AND a.car_link <> b.car_link
QUALIFY rank <= 5
