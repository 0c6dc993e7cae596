-- The raw table after upserting the last day's latest valid records by listing URL.
WITH s AS (SELECT DISTINCT * FROM listing_sightings),
v AS (
  SELECT *, TRY_CAST(NULLIF(regexp_replace(price_text, '[^0-9]', '', 'g'), '') AS BIGINT) AS price, TRY_CAST(NULLIF(regexp_replace(mileage_text, '[^0-9]', '', 'g'), '') AS BIGINT) AS mileage
  FROM s
  WHERE car_name IS NOT NULL AND dealer IS NOT NULL
    AND coalesce(regexp_matches(price_text, '[0-9]'), false) AND coalesce(regexp_matches(mileage_text, '[0-9]'), false)
),
day AS (SELECT max(CAST(fetched_at AS DATE)) AS d FROM listing_sightings),
today AS (SELECT v.* FROM v, day WHERE CAST(v.fetched_at AS DATE) = day.d),
src AS (
  SELECT * FROM today
  QUALIFY row_number() OVER (PARTITION BY car_link ORDER BY fetched_at DESC, sighting_id DESC) = 1
),
fs AS (SELECT car_link, min(fetched_at) AS first_seen FROM today GROUP BY car_link)
SELECT coalesce(t.car_link, src.car_link) AS car_link,
       CASE WHEN src.car_link IS NOT NULL THEN src.car_name ELSE t.car_name END AS car_name,
       CASE WHEN src.car_link IS NOT NULL THEN src.dealer ELSE t.dealer END AS dealer,
       CASE WHEN src.car_link IS NOT NULL THEN src.price ELSE t.price END AS price,
       CASE WHEN src.car_link IS NOT NULL THEN src.mileage ELSE t.mileage END AS mileage,
       CASE WHEN t.car_link IS NOT NULL THEN t.ds ELSE fs.first_seen END AS ds
FROM raw_car_data t FULL OUTER JOIN src ON t.car_link = src.car_link
LEFT JOIN fs ON fs.car_link = src.car_link
