-- One versioned row per run of equal values per listing.
WITH s AS (SELECT DISTINCT * FROM listing_sightings),
v AS (
  SELECT *, TRY_CAST(NULLIF(regexp_replace(price_text, '[^0-9]', '', 'g'), '') AS BIGINT) AS price, TRY_CAST(NULLIF(regexp_replace(mileage_text, '[^0-9]', '', 'g'), '') AS BIGINT) AS mileage
  FROM s
  WHERE car_name IS NOT NULL AND dealer IS NOT NULL
    AND coalesce(regexp_matches(price_text, '[0-9]'), false) AND coalesce(regexp_matches(mileage_text, '[0-9]'), false)
),
o AS (
  SELECT *, CASE WHEN lag(sighting_id) OVER w IS NULL
                   OR (car_name, dealer, price, mileage) IS DISTINCT FROM
                      (lag(car_name) OVER w, lag(dealer) OVER w, lag(price) OVER w, lag(mileage) OVER w)
                 THEN 1 ELSE 0 END AS start
  FROM v WINDOW w AS (PARTITION BY car_link ORDER BY fetched_at, sighting_id)
),
n AS (SELECT *, sum(start) OVER (PARTITION BY car_link ORDER BY fetched_at, sighting_id ROWS UNBOUNDED PRECEDING) AS version FROM o),
g AS (
  SELECT car_link, CAST(version AS INTEGER) AS version,
         arg_min(car_name, (fetched_at, sighting_id)) AS car_name, arg_min(dealer, (fetched_at, sighting_id)) AS dealer,
         arg_min(price, (fetched_at, sighting_id)) AS price, arg_min(mileage, (fetched_at, sighting_id)) AS mileage,
         min(fetched_at) AS valid_from
  FROM n GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (PARTITION BY car_link ORDER BY version) AS valid_to,
       lead(valid_from) OVER (PARTITION BY car_link ORDER BY version) IS NULL AS is_current
FROM g
