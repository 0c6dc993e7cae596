-- Every price cut between consecutive valid sightings of a listing.
WITH s AS (SELECT DISTINCT * FROM listing_sightings),
v AS (
  SELECT *, TRY_CAST(NULLIF(regexp_replace(price_text, '[^0-9]', '', 'g'), '') AS BIGINT) AS price, TRY_CAST(NULLIF(regexp_replace(mileage_text, '[^0-9]', '', 'g'), '') AS BIGINT) AS mileage
  FROM s
  WHERE car_name IS NOT NULL AND dealer IS NOT NULL
    AND coalesce(regexp_matches(price_text, '[0-9]'), false) AND coalesce(regexp_matches(mileage_text, '[0-9]'), false)
),
o AS (SELECT *, lag(price) OVER (PARTITION BY car_link ORDER BY fetched_at, sighting_id) AS old_price FROM v)
SELECT car_link, sighting_id, fetched_at, old_price, price AS new_price,
       (old_price - price) / old_price AS drop_pct
FROM o WHERE price < old_price AND old_price <> 0
