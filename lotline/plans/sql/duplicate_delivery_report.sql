-- Per landing day: rows, distinct ids, redelivered copies and conflicting ids.
WITH per_id AS (
  SELECT CAST(landed_at AS DATE) AS day, sighting_id, count(*) AS n,
         count(DISTINCT (sighting_id, car_link, car_name, dealer, price_text, mileage_text, stock_type, seller_type, zip,
                         distance_mi, shippable, listed_at, fetched_at, landed_at)) AS variants
  FROM listing_sightings GROUP BY ALL
)
SELECT day, sum(n) AS rows, count(*) AS distinct_ids, sum(n) - count(*) AS redelivered, count_if(variants > 1) AS conflicting
FROM per_id GROUP BY day
