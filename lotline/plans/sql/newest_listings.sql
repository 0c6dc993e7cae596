-- The first fifty listings newest first.
WITH st AS (
  SELECT * FROM listing_sightings
  QUALIFY row_number() OVER (PARTITION BY car_link ORDER BY fetched_at DESC, sighting_id DESC) = 1
),
r AS (SELECT CAST(row_number() OVER (ORDER BY listed_at DESC, car_link ASC) AS INTEGER) AS rank, car_link, listed_at FROM st)
SELECT * FROM r WHERE rank <= 50
