-- Used dealership listings near ZIP 98052 or shippable, by current state.
WITH st AS (
  SELECT * FROM listing_sightings WHERE zip = '98052'
  QUALIFY row_number() OVER (PARTITION BY car_link ORDER BY fetched_at DESC, sighting_id DESC) = 1
),
k AS (
  SELECT * FROM st
  WHERE stock_type = 'used' AND seller_type IN ('dealership')
    AND (coalesce(distance_mi <= 10, false) OR coalesce(shippable, false))
)
SELECT car_link, car_name, price_text, distance_mi, shippable, listed_at FROM k
