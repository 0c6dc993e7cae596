-- Per listing: first, last, lowest and highest price, changes and observations.
WITH s AS (SELECT DISTINCT * FROM listing_sightings),
v AS (
  SELECT *, TRY_CAST(NULLIF(regexp_replace(price_text, '[^0-9]', '', 'g'), '') AS BIGINT) AS price, TRY_CAST(NULLIF(regexp_replace(mileage_text, '[^0-9]', '', 'g'), '') AS BIGINT) AS mileage
  FROM s
  WHERE car_name IS NOT NULL AND dealer IS NOT NULL
    AND coalesce(regexp_matches(price_text, '[0-9]'), false) AND coalesce(regexp_matches(mileage_text, '[0-9]'), false)
),
o AS (SELECT *, lag(price) OVER (PARTITION BY car_link ORDER BY fetched_at, sighting_id) AS prev,
             row_number() OVER (PARTITION BY car_link ORDER BY fetched_at, sighting_id) AS rn
      FROM v)
SELECT car_link,
       arg_min(price, (fetched_at, sighting_id)) AS first_price,
       arg_max(price, (fetched_at, sighting_id)) AS last_price,
       min(price) AS min_price, max(price) AS max_price,
       count_if(rn > 1 AND price IS DISTINCT FROM prev) AS changes, count(*) AS observations
FROM o GROUP BY car_link
