-- One row per listing and day on the market, with the last valid values on or before the day.
WITH s AS (SELECT DISTINCT * FROM listing_sightings),
v AS (
  SELECT *, date_trunc('week', fetched_at)::DATE AS week, string_split(car_name, ' ')[2] AS brand,
         CASE WHEN regexp_full_match(string_split(car_name, ' ')[1], '[+-]?[0-9]+') THEN TRY_CAST(string_split(car_name, ' ')[1] AS INTEGER) END AS year
  FROM (SELECT *, TRY_CAST(NULLIF(regexp_replace(price_text, '[^0-9]', '', 'g'), '') AS BIGINT) AS price,
                  TRY_CAST(NULLIF(regexp_replace(mileage_text, '[^0-9]', '', 'g'), '') AS BIGINT) AS mileage FROM s)
  WHERE car_name IS NOT NULL AND dealer IS NOT NULL AND price IS NOT NULL AND mileage IS NOT NULL
),
d AS (SELECT *, fetched_at::DATE AS seen FROM v QUALIFY row_number() OVER (PARTITION BY car_link, fetched_at::DATE ORDER BY fetched_at DESC, sighting_id DESC) = 1),
r AS (SELECT car_link, unnest(generate_series(min(seen), max(seen), INTERVAL 1 DAY))::DATE AS day FROM d GROUP BY car_link),
l AS (SELECT car_link, min(listed_at)::DATE AS listed FROM listing_sightings GROUP BY car_link)
SELECT r.day, r.car_link, d.car_name, d.dealer, d.price, d.mileage, d.seen = r.day AS observed, (r.day - l.listed)::INTEGER AS days_listed
FROM r ASOF JOIN d ON r.car_link = d.car_link AND r.day >= d.seen JOIN l ON l.car_link = r.car_link
