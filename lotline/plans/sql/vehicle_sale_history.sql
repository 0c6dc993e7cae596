-- Listings of one car chained in time, with the span and the prices of the whole chain.
WITH RECURSIVE v AS (
  SELECT DISTINCT car_link, sighting_id, fetched_at, listed_at, lower(regexp_replace(regexp_replace(car_name, '^[ \x{00A0}]+|[ \x{00A0}]+$', '', 'g'), '[ \x{00A0}]+', ' ', 'g')) AS t, lower(regexp_replace(regexp_replace(dealer, '^[ \x{00A0}]+|[ \x{00A0}]+$', '', 'g'), '[ \x{00A0}]+', ' ', 'g')) AS d,
         TRY_CAST(regexp_replace(price_text, '[^0-9]', '', 'g') AS BIGINT) AS price,
         TRY_CAST(regexp_replace(mileage_text, '[^0-9]', '', 'g') AS BIGINT) AS mileage
  FROM listing_sightings
  WHERE car_name IS NOT NULL AND dealer IS NOT NULL
    AND coalesce(regexp_matches(price_text, '[0-9]'), false) AND coalesce(regexp_matches(mileage_text, '[0-9]'), false)
),
b AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY car_link ORDER BY fetched_at, sighting_id) = 1),
e AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY car_link ORDER BY fetched_at DESC, sighting_id DESC) = 1),
l AS (SELECT car_link, min(listed_at) AS listed_at FROM v GROUP BY car_link),
n AS (
  SELECT x.car_link, x.fetched_at AS ended, y.car_link AS heir
  FROM e x JOIN e z ON z.t = x.t AND z.d = x.d JOIN b y ON y.car_link = z.car_link
  WHERE y.fetched_at > x.fetched_at AND y.fetched_at <= x.fetched_at + INTERVAL 30 DAY AND y.mileage - x.mileage BETWEEN 0 AND 500
  QUALIFY row_number() OVER (PARTITION BY x.car_link ORDER BY y.fetched_at, y.car_link) = 1
),
h AS (SELECT * FROM n QUALIFY row_number() OVER (PARTITION BY heir ORDER BY ended DESC, car_link) = 1),
c AS (
  SELECT car_link AS head, car_link, 1 AS place FROM b WHERE car_link NOT IN (SELECT heir FROM h)
  UNION ALL
  SELECT c.head, h.heir, c.place + 1 FROM c JOIN h ON h.car_link = c.car_link
),
z AS (SELECT head, max(place) AS listings, arg_max(car_link, place) AS tail FROM c GROUP BY head)
SELECT z.head AS car_link, CAST(listings AS BIGINT) AS listings, l.listed_at, e.fetched_at AS last_seen,
       (epoch_us(e.fetched_at) - epoch_us(l.listed_at)) / 86400000000.0::DOUBLE AS days_for_sale,
       b.price AS first_price, e.price AS last_price
FROM z JOIN l ON l.car_link = head JOIN b ON b.car_link = head JOIN e ON e.car_link = tail
