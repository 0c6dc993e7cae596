-- The first page of fifty of the search above, newest first.
WITH st AS (
  SELECT * FROM listing_sightings WHERE zip = '98052'
  QUALIFY row_number() OVER (PARTITION BY car_link ORDER BY fetched_at DESC, sighting_id DESC) = 1
),
k AS (
  SELECT * FROM st
  WHERE stock_type = 'used' AND seller_type IN ('dealership')
    AND (coalesce(distance_mi <= 10, false) OR coalesce(shippable, false))
),
r AS (SELECT CAST(row_number() OVER (ORDER BY listed_at DESC, car_link ASC) AS INTEGER) AS rank, car_link, car_name, price_text, listed_at FROM k)
SELECT * FROM r WHERE rank <= 50
